complete_images AS (
    SELECT * FROM garment_images WHERE len(pixels) = 784 AND list_count(pixels) = 784
)
