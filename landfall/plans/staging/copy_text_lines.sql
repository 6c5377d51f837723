SELECT unnest(array_pop_back(regexp_split_to_array(line_text || chr(10), '\r\n|\r|\n'))) AS line_text
FROM staged_lines
