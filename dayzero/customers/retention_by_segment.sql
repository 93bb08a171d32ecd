-- uses: cohort_retention
SELECT * EXCLUDE (cohort) FROM cohort_retention WHERE cohort = 'recent'
