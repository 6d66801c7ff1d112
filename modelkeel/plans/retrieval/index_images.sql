WITH images AS (
    SELECT *, [('0x' || byte)::INT // 8 FOR byte IN regexp_extract_all(hex(content), '..')] AS bins
    FROM stored_files WHERE starts_with(path, 'images/')
)
SELECT path, if(len(bins) > 0, 'indexed', 'failed') AS status, license, captions,
       if(len(bins) > 0,
          [(len(list_filter(bins, lambda bin: bin = k)) / len(bins))::FLOAT FOR k IN range(32)],
          NULL) AS embedding
FROM images
