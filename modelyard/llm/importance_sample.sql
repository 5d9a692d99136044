WITH texts AS MATERIALIZED (
    SELECT
        is_target, doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (SELECT false AS is_target, doc_id, text FROM documents UNION ALL SELECT true, NULL, text FROM benchmark)
),
features AS MATERIALIZED (
    SELECT is_target, doc_id, unnest([word, word || ' ' || next_word]) AS feature
    FROM (SELECT is_target, doc_id, unnest(words) AS word, unnest(words[2:]) AS next_word FROM texts)
),
-- A CRC-32, one bit at a time; 3988292384 is its polynomial.
buckets AS (
    SELECT
        feature,
        xor(list_reduce(
            list_transform(
                range(4 * len(digits)),
                lambda bit: if(bit % 8 = 0, ('0x' || digits[bit // 4 + 1:bit // 4 + 2])::BIGINT, 0)
            ),
            lambda register, byte: xor(xor(register, byte) >> 1, (xor(register, byte) & 1) * 3988292384),
            4294967295
        ), 4294967295) % 10000 AS bucket
    FROM (SELECT DISTINCT feature, hex(encode(feature)) AS digits FROM features WHERE feature IS NOT NULL)
),
hashed AS MATERIALIZED (SELECT is_target, doc_id, bucket FROM features JOIN buckets USING (feature)),
gains AS (
    SELECT
        bucket,
        floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM (SELECT bucket, sum(is_target::DOUBLE) AS t, sum(1 - is_target::DOUBLE) AS s FROM hashed GROUP BY bucket)
),
weights AS (
    SELECT doc_id, count(*) AS n_features, floor(sum(gain) / count(*))::BIGINT AS mean_gain
    FROM hashed JOIN gains USING (bucket)
    GROUP BY doc_id
),
scores AS (
    SELECT
        doc_id,
        coalesce(n_features, 0) AS n_features,
        coalesce(mean_gain, 0) AS weight,
        weight + floor(
            -1000 * ln(-ln((('0x' || sha256('7:' || doc_id)[:8])::BIGINT + 0.5::DOUBLE) / 4294967296))
        )::BIGINT AS score,
        len(words) AS n_words
    FROM texts LEFT JOIN weights USING (doc_id)
    WHERE NOT is_target
)
SELECT
    doc_id, n_features, weight, score,
    if(n_words >= 20 AND 100 * row_number() OVER best <= 25 * count(*) OVER alike, row_number() OVER best, NULL) AS rank,
    n_words
FROM scores
WINDOW alike AS (PARTITION BY n_words >= 20), best AS (PARTITION BY n_words >= 20 ORDER BY score DESC, doc_id)
