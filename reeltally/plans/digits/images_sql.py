"""DuckDB SQL equivalents of the queries in ``images`` that do not depend on random shuffling."""

IS_COMPLETE_IMAGE = "coalesce(len(pixels) = 784 AND list_count(pixels) = 784, false)"
NORMALISED_PIXELS = "list_transform(pixels, lambda p: (p / 255 - 0.1307) / 0.3081)"

DECODED_IMAGES = """
WITH pairs AS (
    SELECT file_id, split_name, octet_length(label_bytes) - 8 AS n,
           hex(image_bytes) AS image_hex, hex(label_bytes) AS label_hex
    FROM digit_files
), images AS (
    SELECT file_id, split_name, unnest(range(n)) AS image_no,
           unnest(regexp_extract_all(label_hex[17:], '..')) AS label,
           unnest(list_transform(range(n), lambda i: substr(image_hex, 33 + 1568 * i, 1568))) AS hex
    FROM pairs
    WHERE n >= 0 AND length(image_hex) = 2 * (16 + 784 * n)
      AND image_hex[:32] = printf('%08X%08X%08X%08X', 2051, n, 28, 28)
      AND label_hex[:16] = printf('%08X%08X', 2049, n)
)
SELECT file_id, image_no::INTEGER AS image_no, split_name,
       CASE WHEN label <= '09' THEN label::INTEGER END AS label,
       list_transform(regexp_extract_all(hex, '..'), lambda g: ('0x' || g)::SMALLINT) AS pixels
FROM images
"""

PIXEL_STATISTICS = f"""
WITH counts AS (
    SELECT split_name, count(*) FILTER ({IS_COMPLETE_IMAGE}) AS images,
           count(*) FILTER (NOT {IS_COMPLETE_IMAGE}) AS unusable,
           count(*) FILTER ({IS_COMPLETE_IMAGE} AND coalesce(label, -1) NOT BETWEEN 0 AND 9) AS unlabelled
    FROM digit_images GROUP BY split_name
), greys AS (
    SELECT split_name, avg(grey / 255) AS pixel_mean, stddev_pop(grey / 255) AS pixel_std
    FROM (SELECT split_name, unnest(pixels) AS grey FROM digit_images WHERE {IS_COMPLETE_IMAGE})
    GROUP BY split_name
)
SELECT * FROM counts LEFT JOIN greys USING (split_name)
"""

NORMALISED_IMAGES = f"""
SELECT image_id, split_name, label, {NORMALISED_PIXELS}::FLOAT[] AS features
FROM digit_images
WHERE {IS_COMPLETE_IMAGE}
"""
