"""DuckDB reference SQL for the staff-warehouse queries (view ``staff_lines``)."""

_COLUMNS = ("Index", "User_Id", "First_Name", "Last_Name", "Sex", "Email", "Phone",
            "Date_of_birth", "Job_Title")


def _typed(parts: str, null_marker: bool) -> str:
    cols = []
    for k, name in enumerate(_COLUMNS, start=1):
        raw = f"{parts}[{k}]"
        if null_marker:
            raw = f"NULLIF({raw}, '\\N')"
        if name == "Index":
            cols.append(
                f"CASE WHEN regexp_full_match({raw}, '[+-]?[0-9]+') "
                f"THEN TRY_CAST({raw} AS INTEGER) END AS \"Index\""
            )
        else:
            cols.append(f"{raw} AS {name}")
    return ",\n       ".join(cols)


# Plain dialect: split at every comma, nothing trimmed.
PLAIN_STAFF_SQL = f"""
SELECT file, line_no, {_typed("parts", True)}
FROM (SELECT file, line_no, string_split(line, ',') AS parts FROM staff_lines)
"""

# Quoted dialect: header and blank lines skipped, CR dropped, CSV quoting honoured.
QUOTED_STAFF_SQL = rf"""
SELECT file, line_no, {_typed("parts", False)}
FROM (
  SELECT file, line_no,
         list_transform(regexp_extract_all(',' || t, ',((?:[^",]|"[^"]*(?:"|$))*)', 1),
           lambda f: CASE WHEN starts_with(f, '"')
                          THEN replace(regexp_replace(f, '"((?:[^"]|"")*)(?:"|$)', '\1', 'g'), '""', '"')
                          WHEN f = '' THEN NULL ELSE f END) AS parts
  FROM (SELECT file, line_no, line, regexp_replace(line, '\r$', '') AS t FROM staff_lines)
  WHERE t <> ''
    AND NOT (line_no = 1 AND regexp_replace(t, '^\x{{FEFF}}', '') =
             'Index,User_Id,First_Name,Last_Name,Sex,Email,Phone,Date_of_birth,Job_Title')
)
"""

_PLAIN = f"WITH staff AS ({PLAIN_STAFF_SQL})\n"
_QUOTED = f"WITH staff AS ({QUOTED_STAFF_SQL})\n"

STAFF_PLAIN_SCAN_SQL = _PLAIN + "SELECT * FROM staff"
STAFF_QUOTED_SCAN_SQL = _QUOTED + "SELECT * FROM staff"
STAFF_LOAD_JOB_SQL = _PLAIN + f"SELECT {', '.join(chr(34) + c + chr(34) for c in _COLUMNS)} FROM staff"

COUNT_BY_SEX_SQL = _PLAIN + 'SELECT Sex, count(*) AS "Count" FROM staff GROUP BY Sex'
COUNT_BY_SEX_QUOTED_SQL = _QUOTED + 'SELECT Sex, count(*) AS "Count" FROM staff GROUP BY Sex'

COUNT_BY_JOB_TITLE_SQL = _PLAIN + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, Job_Title NULLS LAST) AS INTEGER) AS position,
       Job_Title, n AS "Count"
FROM (SELECT Job_Title, count(*) AS n FROM staff GROUP BY Job_Title)
"""

_TOP_TITLES = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, Job_Title NULLS LAST) AS INTEGER) AS rank,
       Job_Title, n AS "Count"
FROM (SELECT Job_Title, count(*) AS n FROM staff GROUP BY Job_Title)
ORDER BY n DESC, Job_Title NULLS LAST LIMIT 3
"""
TOP_JOB_TITLES_SQL = _PLAIN + _TOP_TITLES
TOP_JOB_TITLES_QUOTED_SQL = _QUOTED + _TOP_TITLES

REPEATED_FIRST_NAMES_SQL = _PLAIN + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, First_Name NULLS LAST) AS INTEGER) AS position,
       First_Name, n AS "Count"
FROM (SELECT First_Name, count(*) AS n FROM staff GROUP BY First_Name HAVING count(*) > 1)
"""

REPEATED_USER_IDS_SQL = _PLAIN + """
SELECT User_Id, count(*) AS "Count" FROM staff GROUP BY User_Id HAVING count(*) > 1
"""

JOB_TITLE_BY_SEX_SQL = _PLAIN + """
SELECT Job_Title, Sex, count(*) AS "Count" FROM staff GROUP BY Job_Title, Sex
"""

STAFF_DUPLICATE_RECORDS_SQL = _PLAIN + """
SELECT User_Id, First_Name, Last_Name, Sex, Email, Phone, Date_of_birth, Job_Title, count(*) AS copies
FROM staff WHERE User_Id IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
"""

STAFF_BAD_LINES_SQL = r"""
SELECT file, line_no, CAST(len(parts) AS INTEGER) AS fields, reason FROM (
  SELECT file, line_no, parts,
         CASE WHEN regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '') =
                   'Index,User_Id,First_Name,Last_Name,Sex,Email,Phone,Date_of_birth,Job_Title' THEN 'header'
              WHEN line = '' THEN 'blank'
              WHEN len(parts) < 9 THEN 'short'
              WHEN len(parts) > 9 THEN 'long'
              WHEN NOT (regexp_full_match(parts[1], '[+-]?[0-9]+')
                        AND TRY_CAST(parts[1] AS INTEGER) IS NOT NULL) THEN 'bad_index'
         END AS reason
  FROM (SELECT file, line_no, line, string_split(line, ',') AS parts FROM staff_lines)
) WHERE reason IS NOT NULL
"""

# One clean record per user id: outer blanks gone, empty text and \\N NULL, the last file and line win.
STAFF_CLEAN_SQL = f"""
WITH rows AS ({QUOTED_STAFF_SQL}),
sizes AS (
  SELECT DISTINCT file, line_no, len(regexp_extract_all(',' || regexp_replace(line, '\\r$', ''), ',((?:[^",]|"[^"]*(?:"|$))*)', 1)) AS n
  FROM staff_lines
),
clean AS (
  SELECT DISTINCT file, line_no, {", ".join(f"NULLIF(NULLIF(trim({c}, ' '), ''), chr(92) || 'N') AS {c}" for c in _COLUMNS if c != "Index")}
  FROM rows JOIN sizes USING (file, line_no) WHERE n = 9
)
SELECT User_Id, First_Name, Last_Name, lower(Sex) AS Sex, Email, Phone,
       CASE WHEN regexp_full_match(Date_of_birth, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(Date_of_birth AS DATE)
            WHEN regexp_full_match(Date_of_birth, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
            THEN TRY_CAST(Date_of_birth[7:10] || '-' || Date_of_birth[4:5] || '-' || Date_of_birth[1:2] AS DATE) END AS Date_of_birth,
       Job_Title
FROM clean WHERE User_Id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY User_Id ORDER BY file DESC, line_no DESC) = 1
"""
