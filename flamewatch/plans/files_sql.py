"""DuckDB reference queries for the jobs in ``flamewatch.plans.files`` that have exact results."""

from flamewatch.functions.labels import LABELS
from flamewatch.plans.common_sql import (
    ALL_RATED,
    LABEL_COLUMNS,
    LABEL_TOTAL,
    tfidf_ctes,
)

_LABEL_FIELDS = ", ".join(
    f"list_position(['0', '1'], trim(fields[{field_index}], ' ')) - 1 AS {label}"
    for label, field_index in zip(LABELS, (3, 4, 5, 7, 8, 9), strict=True)
)

_RECORDS = f"""
records AS (
    SELECT *, fields[1] AS comment_text, fields[2] AS source_id,
        {_LABEL_FIELDS},
        CASE WHEN len(fields) <> 10 THEN 'field_count' WHEN {ALL_RATED} THEN 'valid' ELSE 'bad_label' END AS status
    FROM split),
valid AS (SELECT * FROM records WHERE status = 'valid')"""

PARSED_LINES = f"split AS (SELECT *, string_split(raw_line, ',') AS fields FROM comment_lines), {_RECORDS}"

VALID_TEXTS = (
    "SELECT struct_pack(file_name, line_no) AS id, comment_text AS text, * FROM valid"
)

SCAN_COMMENT_LINES = "SELECT file_name, raw_line FROM comment_lines"

INGEST_COMMENT_RECORDS = f"""
WITH {PARSED_LINES}
SELECT file_name, status, source_id, comment_text, {LABEL_COLUMNS} FROM valid
UNION ALL BY NAME
SELECT file_name, status, raw_line AS bad_line FROM records WHERE status <> 'valid'"""

# A field is either unquoted or starts with a quote. Trailing text is allowed after the closing quote.
_CLOSED = r'"(?:[^"]|"")*"'
_TAIL = r'(?:[^",\n][^,\n]*)?'
_FIELD = f"(?:{_CLOSED})?{_TAIL}"
_ENDS_OPEN = f'(?:{_FIELD},)*"(?:[^"]|"")*'

# Encode each line by its effect on an open quoted field: r restarts, s stays inside it, c closes it. Uppercase means
# the line opens a quoted field if none is open. A regex over each file's codes then finds the record boundaries.
_QUOTED_RECORDS = rf"""
marked AS (
    SELECT *, regexp_full_match(raw_line, '{_ENDS_OPEN}') AS opens, CASE
        WHEN regexp_matches(raw_line, '^(?:[^"]|"")*"[^",]') THEN 'r'
        WHEN regexp_full_match('"' || raw_line, '{_ENDS_OPEN}') THEN 's' ELSE 'c' END AS letter,
        row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS place
    FROM comment_lines),
files AS (
    SELECT file_name, regexp_extract_all(
        string_agg(if(opens, upper(letter), letter), '' ORDER BY place), '[rsc]|[RSC][sS]*[cC]?') AS shapes
    FROM marked GROUP BY 1),
shapes AS (SELECT file_name, unnest(shapes) AS shape, generate_subscripts(shapes, 1) AS number FROM files),
ends AS (
    SELECT *, regexp_full_match(shape, '[rsc]|.+[cC]') AS closes,
        (sum(length(shape)) OVER (PARTITION BY file_name ORDER BY number))::BIGINT + 1 AS next_place
    FROM shapes),
places AS (SELECT file_name, number, closes, unnest(range(next_place - length(shape), next_place)) AS place FROM ends),
whole AS (
    SELECT file_name, closes, string_agg(raw_line, chr(10) ORDER BY place) AS record
    FROM marked JOIN places USING (file_name, place) GROUP BY file_name, number, closes, if(closes, 0, place)),
split AS (
    SELECT file_name, record, closes, [
        replace(regexp_extract(field, '^{_CLOSED}')[2:-2], '""', '"') || regexp_replace(field, '^{_CLOSED}', '')
        FOR field IN regexp_extract_all(record || ',', '({_FIELD}),', 1)
        IF closes OR NOT regexp_full_match(record, '{_ENDS_OPEN}')] AS fields
    FROM whole WHERE record <> '' OR NOT closes),
{_RECORDS}"""

INGEST_QUOTED_RECORDS = f"WITH {_QUOTED_RECORDS} SELECT file_name, source_id, comment_text, {LABEL_COLUMNS} FROM valid"

INGEST_QUOTED_AUDIT = f"""
WITH {_QUOTED_RECORDS}
SELECT file_name,
    count(*) FILTER (status = 'valid') AS n_valid,
    count(*) FILTER (status = 'field_count' AND closes) AS n_field_count,
    count(*) FILTER (status = 'bad_label' AND closes) AS n_bad_label,
    count(*) FILTER (status <> 'valid' AND NOT closes) AS n_unclosed_lines,
    count(*) FILTER (status = 'valid' AND contains(record, '"')) AS n_quoted,
    count(*) FILTER (status = 'valid' AND contains(record, chr(10))) AS n_multiline,
    max(length(record)) FILTER (status = 'valid')::INT AS longest_record
FROM records GROUP BY 1"""

INGEST_AUDIT = f"""
WITH {PARSED_LINES}
SELECT file_name,
    count(*) AS n_lines,
    count(*) FILTER (status = 'valid') AS n_valid,
    count(*) FILTER (status = 'field_count') AS n_field_count,
    count(*) FILTER (status = 'bad_label') AS n_bad_label,
    count(*) FILTER (status = 'valid' AND trim(fields[10], ' ') <> ({LABEL_TOTAL})::VARCHAR) AS n_wrong_total,
    max(length(raw_line))::INT AS longest_line
FROM records GROUP BY 1"""

PROJECT_COMMENTS = (
    f"WITH {PARSED_LINES} SELECT file_name, line_no, comment_text FROM valid"
)

PROJECT_LABELS = (
    f"WITH {PARSED_LINES} SELECT file_name, line_no, {LABEL_COLUMNS} FROM valid"
)

EXPORT_COMMENT_FILES = rf"""
SELECT comment_id, concat_ws(',',
    regexp_replace(lower(coalesce(comment_text, '')), '[,"\r\n]', ' ', 'g'),
    comment_id, identity_hate, insult, obscene,
    regexp_replace(coalesce(source_split, ''), '[,"\r\n]', ' ', 'g'),
    severe_toxic, threat, toxic, {LABEL_TOTAL}) AS raw_line
FROM talk_comments WHERE {ALL_RATED}"""

FILES_TO_LABEL_CORRELATIONS = f"WITH {PARSED_LINES} " + " UNION ALL ".join(
    f"SELECT '{label}' AS label, count(*) AS n, nullif(corr({label}, toxic), 'nan') AS corr FROM valid"
    for label in LABELS
)

FILES_TO_TFIDF = f"""
WITH {PARSED_LINES}, {tfidf_ctes(VALID_TEXTS)}
SELECT source_id, bucket, tf, tfidf FROM weights JOIN docs USING (id)"""
