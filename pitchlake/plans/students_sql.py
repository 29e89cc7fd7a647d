"""DuckDB SQL stating what the exam-file jobs return."""

from pitchlake.plans.ingest_sql import integer, trimmed

STUDENT_ROW_COUNT_SQL = "SELECT COUNT(*) AS rows FROM student_scores"

FIRST_STUDENT_ROW_SQL = f"""SELECT student_id, subject, year, score,
       CASE WHEN regexp_matches({trimmed('year')}, '^[0-9]+$') THEN TRY_CAST({trimmed('year')} AS INTEGER) END AS year_i
FROM student_scores
ORDER BY student_id ASC NULLS FIRST, subject ASC NULLS FIRST, year ASC NULLS FIRST, score ASC NULLS FIRST
LIMIT 1"""

STUDENTS_SUBJECT_SINCE_YEAR_SQL = f"""SELECT * FROM student_scores
WHERE subject = 'Modern Art' AND {integer('year')} >= 2007"""

MAX_SCORE_PER_YEAR_SQL = f"""SELECT {integer('year')} AS year, MAX({integer('score')}) AS top
FROM student_scores GROUP BY 1
ORDER BY top DESC NULLS LAST, year ASC NULLS LAST"""
