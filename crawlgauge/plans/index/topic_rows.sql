-- UK COVID news pages.
-- uses: uk_rows
SELECT * FROM uk_rows WHERE contains(lower(url), 'covid') AND contains(lower(url), '/news/')
