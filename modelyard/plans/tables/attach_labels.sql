SELECT documents.doc_id, lang, quality, toxic, labels.doc_id IS NOT NULL AS has_labels
FROM documents LEFT JOIN labels ON labels.doc_id = documents.doc_id
