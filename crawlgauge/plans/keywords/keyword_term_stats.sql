-- uses: term_figures
SELECT * EXCLUDE (page, first_position, spelling) FROM term_figures
