-- uses: members
SELECT * FROM members
