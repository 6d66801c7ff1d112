-- uses: parsed_results
WITH messages AS (
    SELECT result_id, unnest(sent -> '$.messages[*]') AS m,
           generate_subscripts(sent -> '$.messages[*]', 1) - 1 AS message_no
    FROM parsed_results WHERE kind = 'image'
), parts AS (
    SELECT result_id, message_no, unnest(m -> '$.content[*]') AS part,
           generate_subscripts(m -> '$.content[*]', 1) - 1 AS part_no
    FROM messages
), images AS (
    SELECT *, part ->> 'image' AS image FROM parts WHERE json_type(part, 'image') = 'VARCHAR'
)
SELECT result_id, message_no::INT AS message_no, part_no::INT AS part_no,
       CASE WHEN path IS NOT NULL THEN 'file' WHEN image LIKE 'ImageFile!%' THEN 'missing'
            WHEN image LIKE 'ImageUrl!%' THEN 'url' ELSE 'inline' END AS source,
       if(source IN ('url', 'inline'), image, base64(content)) AS sent_value,
       if(source = 'inline', '<Encoded image data has been scrubbed>', image) AS logged_value
FROM images LEFT JOIN stored_files ON image = 'ImageFile!' || path
