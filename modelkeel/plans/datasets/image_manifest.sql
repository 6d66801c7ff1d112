SELECT path AS image_url, octet_length(content) AS size_bytes, license,
       coalesce(list_filter(string_split(f.captions, '||'), lambda c: c <> ''), []) AS captions,
       coalesce((SELECT list(struct_pack(box_id, label, top_x, top_y, bottom_x, bottom_y)
                             ORDER BY box_id)
                 FROM image_boxes WHERE source = 'truth' AND image_path = path), []) AS annotations
FROM stored_files f WHERE starts_with(path, 'images/')
