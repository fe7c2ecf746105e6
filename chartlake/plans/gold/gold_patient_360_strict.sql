SELECT * FROM strict_gold
