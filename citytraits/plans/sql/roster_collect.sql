-- uses: live_admissions
SELECT * FROM live_admissions
