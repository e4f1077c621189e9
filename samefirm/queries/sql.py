"""Independent DuckDB SQL implementations of some queries, used as reference results in tests.

Most queries have no reference SQL because they need NFKC normalization, which DuckDB lacks.
"""

from samefirm.functions.cells import MISSING_MARKERS

_WHITE_SPACE = r"[\t-\r\x1c-\x1f\x85\p{Z}]"


def _explode_id_list_sql(table: str, column: str) -> str:
    """Build SQL that explodes an id list into one row per item, with null for empty items."""
    return f"""
        SELECT source1_entity_id,
               nullif(regexp_replace(item, '^{_WHITE_SPACE}+|{_WHITE_SPACE}+$', '', 'g'), '') AS id
        FROM (SELECT source1_entity_id, unnest(string_split(coalesce({column}, ''), ',')) AS item
              FROM {table})"""


_TRUE_ITEMS = _explode_id_list_sql("train_ground_truth", "matched_entity_ids")
_PROPOSED_ITEMS = _explode_id_list_sql("proposed_candidates", "candidate_entity_ids")

_RAW_FIELDS = """
    coalesce(business_name, '') AS business_name,
    coalesce(business_address, '') AS business_address,
    coalesce(country, '') AS country"""

POOL_RECORDS = f"""
    SELECT entity_id, 'S2' AS source, {_RAW_FIELDS} FROM train_source2
    UNION
    SELECT entity_id, 'S3', {_RAW_FIELDS} FROM train_source3"""

TRUTH_SETS = f"""
    SELECT source1_entity_id,
           list_sort(list_distinct(list(id))) AS matched_entity_ids,
           count(DISTINCT id) AS n_matches
    FROM ({_TRUE_ITEMS})
    GROUP BY source1_entity_id"""

HOLDOUT = """
    SELECT entity_id,
           row_number() OVER (ORDER BY md5('42:' || entity_id), entity_id)
               <= greatest(1, count(*) OVER () // 5) AS is_holdout
    FROM train_source1"""

DEVELOPMENT_TRUTH = f"""
    SELECT *
    FROM (SELECT entity_id AS source1_entity_id FROM ({HOLDOUT})
          WHERE is_holdout ORDER BY entity_id LIMIT 500)
    LEFT JOIN ({TRUTH_SETS}) USING (source1_entity_id)"""

CANDIDATE_FILE_ERRORS = f"""
    WITH item_counts AS (
        SELECT source1_entity_id,
               count(id) - count(DISTINCT id) AS repeated,
               count(DISTINCT id) FILTER (id NOT IN (SELECT entity_id FROM ({POOL_RECORDS})))
                   AS not_in_pool
        FROM ({_PROPOSED_ITEMS})
        GROUP BY source1_entity_id
    ), row_counts AS (
        SELECT source1_entity_id, count(*) AS n FROM proposed_candidates GROUP BY source1_entity_id
    ), anchors AS (
        SELECT entity_id AS source1_entity_id, true AS known FROM train_source1
    )
    SELECT source1_entity_id,
           coalesce(known, false) AS is_anchor,
           coalesce(n, 0) AS n_rows,
           coalesce(repeated, 0) AS n_repeated_ids,
           coalesce(not_in_pool, 0) AS n_unknown_ids
    FROM row_counts
    JOIN item_counts USING (source1_entity_id)
    FULL JOIN anchors USING (source1_entity_id)
    WHERE NOT is_anchor OR n_rows != 1 OR n_repeated_ids + n_unknown_ids > 0"""

_OVERLAP = f"""
    SELECT source1_entity_id,
           len(coalesce(proposed, [])) AS n_candidates,
           n_matches AS n_true,
           list_filter(matched_entity_ids, lambda id: id IN coalesce(proposed, [])) AS found,
           list_filter(matched_entity_ids, lambda id: id NOT IN coalesce(proposed, [])) AS missed
    FROM ({TRUTH_SETS})
    LEFT JOIN (SELECT source1_entity_id, list_distinct(list(id)) AS proposed
               FROM ({_PROPOSED_ITEMS}) GROUP BY source1_entity_id) USING (source1_entity_id)"""

FOUND_AND_MISSED = f"""
    SELECT source1_entity_id, n_candidates, n_true,
           coalesce(array_to_string(found, ','), '') AS found_entity_ids,
           coalesce(array_to_string(missed, ','), '') AS missed_entity_ids,
           len(found) / nullif(n_true, 0) AS entity_recall
    FROM ({_OVERLAP})"""

RECALL_SUMMARY = f"""
    SELECT avg(len(found) / nullif(n_true, 0)) AS macro_recall,
           sum(len(found)) / nullif(sum(n_true), 0) AS micro_recall,
           count(*) FILTER (n_true > 0) AS n_entities_with_matches,
           count(*) FILTER (n_true > 0 AND len(found) = 0) AS n_entities_fully_missed,
           coalesce(avg(n_candidates), 0) AS avg_candidates_per_entity
    FROM ({_OVERLAP})"""

MISSED_EXAMPLES = f"""
    SELECT source1_entity_id,
           len(missed) AS n_missed,
           array_to_string(missed, ',') AS missed_entity_ids
    FROM ({_OVERLAP})
    WHERE n_missed > 0
    ORDER BY source1_entity_id
    LIMIT 10"""

MERGED_POOL = f"""
    WITH history AS (
        FROM test_source2
        UNION ALL BY NAME FROM test_source3
        UNION ALL BY NAME FROM pool_changes
        WHERE left(entity_id, 3) IN ('S2-', 'S3-')
          AND change_kind IN ('upsert', 'delete')
          AND changed_at IS NOT NULL
    )
    SELECT entity_id, left(entity_id, 2) AS source, {_RAW_FIELDS}, change_id AS last_change_id
    FROM history
    QUALIFY change_kind IS DISTINCT FROM 'delete' AND 1 = row_number() OVER (
        PARTITION BY entity_id ORDER BY changed_at DESC NULLS LAST, change_id DESC)"""

_CELL = r'(?:"(?:[^"]|"")*"|[^"\t][^\t]*|)'
_PARSED_LINES = rf"""
    WITH terminated AS (
        SELECT *, if(line_no = 1, regexp_replace(line_text, '^\x{{feff}}', ''), line_text) || chr(9)
                      AS body
        FROM source_file_lines
    ), cut AS (
        SELECT *, CASE WHEN regexp_full_match(body, '({_CELL}\t)*') THEN list_transform(
                      regexp_extract_all(body, '({_CELL})\t', 1),
                      lambda cell: if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell))
                  END AS cells
        FROM terminated
    ), headers AS (
        SELECT file_name, cells AS header
        FROM cut, (SELECT ['business_address', 'business_name', 'country', 'entity_id'] AS wanted)
        WHERE line_no = 1 AND list_sort(list_filter(cells, lambda cell: cell IN wanted)) = wanted
    ), data_lines AS (
        SELECT *,
               list_transform(cells, lambda cell: if(cell IN {MISSING_MARKERS}, '', cell)) AS kept
        FROM cut LEFT JOIN headers USING (file_name)
        WHERE line_no != 1 AND trim(line_text, ' ') != ''
    )
    SELECT line_id, file_name, line_no, line_text,
           coalesce(kept[list_position(header, 'entity_id')], '') AS entity_id,
           coalesce(kept[list_position(header, 'business_name')], '') AS business_name,
           coalesce(kept[list_position(header, 'business_address')], '') AS business_address,
           coalesce(kept[list_position(header, 'country')], '') AS country,
           CASE WHEN header IS NULL THEN 'bad_header'
                WHEN cells IS NULL THEN 'bad_quoting'
                WHEN len(cells) > len(header) THEN 'too_many_cells'
                WHEN entity_id = '' THEN 'missing_id' END AS reason
    FROM data_lines"""

INGESTED_RECORDS = f"""
    SELECT * EXCLUDE (line_no, line_text, reason) FROM ({_PARSED_LINES}) WHERE reason IS NULL"""

QUARANTINED_LINES = f"""
    SELECT line_id, file_name, line_no, line_text, reason
    FROM ({_PARSED_LINES})
    WHERE reason IS NOT NULL"""
