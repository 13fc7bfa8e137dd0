-- uses: checked_candidates
SELECT * FROM checked_candidates WHERE reason IS NOT NULL
