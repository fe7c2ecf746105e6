SELECT * FROM file_gold
