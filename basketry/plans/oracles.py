"""Reference SQL (DuckDB dialect) stating what many of the jobs return.

Each constant is a plain SQL statement over the input tables registered as views
under their table names.  Tests run a job and its statement over the same
tables and compare the results; the jobs themselves never use this SQL.
"""

from __future__ import annotations

# Checklist lines split at every comma: the first piece is the name, the rest the items.
_BASKETS = """
baskets AS (
    SELECT file_name, line_no, value,
           string_split(value, ',') AS parts,
           string_split(value, ',')[1] AS name,
           string_split(value, ',')[2:] AS items
    FROM basket_lines
)"""

# Distinct (line, item) pairs.
_LINE_ITEMS = _BASKETS + """,
line_items AS (
    SELECT DISTINCT file_name, line_no, unnest(items) AS item FROM baskets
)"""

# Distinct (code, feature) pairs: a territory code listed on a line with that name.
_INCIDENCE = _BASKETS + """,
incidence AS (
    SELECT DISTINCT i.item AS code, i.name AS feature
    FROM (SELECT name, unnest(items) AS item FROM baskets) i
    JOIN territories t ON t.code = i.item
),
sizes AS (
    SELECT t.pos, t.code, count(i.feature)::BIGINT AS size
    FROM territories t LEFT JOIN incidence i ON i.code = t.code
    GROUP BY t.pos, t.code
),
pairs AS (
    SELECT a.pos AS pos_a, a.code AS code_a, b.pos AS pos_b, b.code AS code_b,
           a.size AS size_a, b.size AS size_b,
           (SELECT count(*) FROM incidence x JOIN incidence y
              ON x.feature = y.feature AND x.code = a.code AND y.code = b.code)::BIGINT AS overlap
    FROM sizes a JOIN sizes b ON a.pos < b.pos
)"""

# Python list text of a string list: ['a', 'b'].
_LIST_TEXT = "'[' || array_to_string(list_transform({0}, lambda x: '''' || x || ''''), ', ') || ']'"

READ_BASKETS_SQL = "WITH" + _BASKETS + """
SELECT file_name, line_no, name, items FROM baskets"""

BASKET_IDS_SQL = """
SELECT file_name, line_no, (row_number() OVER (ORDER BY file_name, line_no) - 1)::BIGINT AS id
FROM basket_lines"""

ENTITY_DOMAIN_SQL = "WITH" + _LINE_ITEMS + """,
counts AS (SELECT item AS entity, count(*)::BIGINT AS baskets FROM line_items GROUP BY item)
SELECT (row_number() OVER (ORDER BY entity) - 1)::BIGINT AS pos, entity,
       entity IN (SELECT code FROM territories) AS in_domain, baskets
FROM counts"""

RENDERED_LINES_SQL = "WITH" + _BASKETS + """,
numbered AS (
    SELECT (row_number() OVER (ORDER BY file_name, line_no) - 1)::BIGINT AS id, name, items
    FROM baskets
)
SELECT id, id::VARCHAR || ',' || name || ',' || """ + _LIST_TEXT.format("items") + """ AS line
FROM numbered"""

FEATURE_VOCABULARY_SQL = "WITH" + _BASKETS + """
SELECT name, count(*)::BIGINT AS baskets FROM baskets GROUP BY name"""

BASKETS_CONTAINING_FIRST_CODE_SQL = "WITH" + _BASKETS + """
SELECT file_name, line_no, name FROM baskets
WHERE list_contains(items, (SELECT code FROM territories WHERE pos = 0))"""

ENTITY_VECTOR_OF_FIRST_CODE_SQL = "WITH" + _BASKETS + """
SELECT name AS feature,
       max(CASE WHEN list_contains(items, (SELECT code FROM territories WHERE pos = 0))
                THEN 1 ELSE 0 END)::BIGINT AS value
FROM baskets GROUP BY name"""

BASKET_COUNT_SQL = "WITH" + _BASKETS + """
SELECT count(*)::BIGINT AS baskets, count(DISTINCT name)::BIGINT AS names,
       (count(*) FILTER (WHERE len(items) = 0))::BIGINT AS empty
FROM baskets"""

ITEM_FREQUENCIES_SQL = "WITH" + _LINE_ITEMS + """
SELECT item, count(*)::BIGINT AS baskets,
       count(*)::DOUBLE / (SELECT count(*) FROM basket_lines)::DOUBLE AS support
FROM line_items GROUP BY item"""

BASKET_SIZE_HISTOGRAM_SQL = "WITH" + _BASKETS + """
SELECT len(list_distinct(items))::INTEGER AS size, count(*)::BIGINT AS baskets,
       count(*)::DOUBLE / (SELECT count(*) FROM basket_lines)::DOUBLE AS share
FROM baskets GROUP BY 1"""

DUPLICATE_BASKET_NAMES_SQL = "WITH" + _BASKETS + """,
repeated AS (
    SELECT name, count(*)::BIGINT AS lines, count(DISTINCT file_name)::BIGINT AS files
    FROM baskets GROUP BY name HAVING count(*) >= 2
),
named_items AS (SELECT DISTINCT name, unnest(items) AS item FROM baskets)
SELECT r.name, r.lines, r.files,
       (SELECT count(*) FROM named_items n WHERE n.name = r.name)::BIGINT AS items
FROM repeated r"""

OUT_OF_DOMAIN_ITEMS_SQL = "WITH" + _LINE_ITEMS + """
SELECT li.item, count(*)::BIGINT AS baskets, t.code AS match
FROM line_items li LEFT JOIN territories t ON t.code = lower(trim(li.item))
WHERE li.item NOT IN (SELECT code FROM territories)
GROUP BY li.item, t.code"""

BASKET_QUALITY_REPORT_SQL = "WITH" + _BASKETS + """,
codes AS (SELECT list(code) AS codes FROM territories),
flagged AS (
    SELECT b.*, count(*) OVER (PARTITION BY name) AS name_lines,
           len(list_filter(items, lambda x: NOT list_contains(c.codes, x))) AS foreign_items
    FROM baskets b, codes c
)
SELECT count(*)::BIGINT AS lines,
       (count(*) FILTER (WHERE value = ''))::BIGINT AS blank,
       (count(*) FILTER (WHERE len(parts) = 1 AND value <> ''))::BIGINT AS name_only,
       (count(*) FILTER (WHERE value LIKE '%,'))::BIGINT AS trailing_comma,
       (count(*) FILTER (WHERE len(list_distinct(items)) < len(items)))::BIGINT AS repeated_item,
       (count(*) FILTER (WHERE foreign_items > 0))::BIGINT AS foreign_item,
       (count(*) FILTER (WHERE name_lines >= 2))::BIGINT AS shared_name
FROM flagged"""

PAIR_COOCCURRENCE_COUNTS_SQL = "WITH" + _LINE_ITEMS + """,
listed AS (SELECT * FROM line_items WHERE item IN (SELECT code FROM territories))
SELECT a.item AS code_a, b.item AS code_b, count(*)::BIGINT AS baskets
FROM listed a JOIN listed b
  ON a.file_name = b.file_name AND a.line_no = b.line_no AND a.item < b.item
GROUP BY 1, 2"""

HEAD_BASKETS_REPORT_SQL = "WITH" + _BASKETS + """,
numbered AS (
    SELECT (row_number() OVER (ORDER BY file_name, line_no) - 1)::BIGINT AS id, name, items
    FROM baskets
)
SELECT id, name, items, id::VARCHAR || ',' || name || ',' || """ + _LIST_TEXT.format("items") + """ AS line
FROM numbered WHERE id < 11"""

INGEST_BASKET_LINES_SQL = "WITH" + _BASKETS + """
SELECT (row_number() OVER (ORDER BY file_name, line_no) - 1)::BIGINT AS id, name, items,
       CASE WHEN value = '' THEN 'blank' END AS reason
FROM baskets"""

ENTITY_VECTORS_SQL = "WITH" + _INCIDENCE + """
SELECT i.code, i.feature, s.size FROM incidence i JOIN sizes s ON s.code = i.code"""

ENTITY_SIZES_SQL = "WITH" + _INCIDENCE + """
SELECT pos, code, size, size = 0 AS zero FROM sizes"""

SQUARED_DISTANCE_ALL_PAIRS_SQL = "WITH" + _INCIDENCE + """
SELECT code_a, code_b, overlap, (size_a + size_b - 2 * overlap)::BIGINT AS dist2 FROM pairs"""

REGION_JACCARD_ALL_PAIRS_SQL = "WITH" + _INCIDENCE + """
SELECT code_a, code_b, overlap AS shared, (size_a + size_b - overlap)::BIGINT AS either,
       CASE WHEN size_a + size_b - overlap > 0
            THEN overlap::DOUBLE / (size_a + size_b - overlap)::DOUBLE END AS jaccard
FROM pairs"""

NEAREST_TERRITORY_SQL = "WITH" + _INCIDENCE + """,
both_ways AS (
    SELECT code_a AS code, code_b AS other, pos_b AS other_pos, size_a + size_b - 2 * overlap AS d FROM pairs
    UNION ALL
    SELECT code_b, code_a, pos_a, size_a + size_b - 2 * overlap FROM pairs
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY d, other_pos) AS rn FROM both_ways
)
SELECT code, other AS nearest, d::BIGINT AS dist2 FROM ranked WHERE rn = 1"""

MEMBERSHIP_REPORT_SQL = "WITH" + _INCIDENCE + """
SELECT p.probe_id, p.taxon_name, p.code_a,
       CASE WHEN p.taxon_name IS NULL OR p.code_a IS NULL
                 OR p.code_a NOT IN (SELECT code FROM territories) THEN NULL
            ELSE EXISTS (SELECT 1 FROM incidence i WHERE i.code = p.code_a AND i.feature = p.taxon_name)
       END AS present
FROM probes p WHERE p.kind = 'member'"""

DISTANCE_REPORT_SQL = "WITH" + _INCIDENCE + """
SELECT p.probe_id, p.code_a, p.code_b,
       CASE WHEN sa.code IS NULL OR sb.code IS NULL THEN NULL
            WHEN p.code_a = p.code_b THEN 0
            ELSE sa.size + sb.size - 2 * (SELECT count(*) FROM incidence x JOIN incidence y
                   ON x.feature = y.feature AND x.code = p.code_a AND y.code = p.code_b)
       END::BIGINT AS dist2
FROM probes p
LEFT JOIN sizes sa ON sa.code = p.code_a
LEFT JOIN sizes sb ON sb.code = p.code_b
WHERE p.kind = 'distance'"""

# random.Random(124).sample(range(84), 3) draws positions 35, 70, 0; the territory
# domain has 84 rows at every scale.
SEED_CENTROIDS_K3_SEED124_SQL = """
SELECT d.cluster::INTEGER AS cluster, t.pos, t.code
FROM (VALUES (0, 35), (1, 70), (2, 0)) d(cluster, pos) JOIN territories t ON t.pos = d.pos"""

# ------------------------------------------------------------------ occurrence feed

_CURRENT = """
current_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY occ_id ORDER BY loaded_at DESC) AS rn
        FROM occurrences {where}
    ) WHERE rn = 1
)"""


def _kept(name: str, where: str = "") -> str:
    return _CURRENT.replace("current_rows", f"{name}_current").format(where=where) + f""",
{name} AS (
    SELECT occ_id, loaded_at, taxon_id, taxon_name, lower(trim(region_code)) AS region,
           observed_at, source
    FROM {name}_current
    WHERE status = 'present' AND taxon_id IS NOT NULL
      AND lower(trim(region_code)) IN (SELECT code FROM territories)
)"""


_KEPT = _kept("kept")

OCCURRENCE_LATEST_VERSIONS_SQL = "WITH" + _CURRENT.format(where="") + """
SELECT occ_id, taxon_id, taxon_name, region_code, observed_at, loaded_at, status, source
FROM current_rows WHERE status <> 'deleted'"""

OCCURRENCE_BASKETS_SQL = "WITH" + _KEPT + """
SELECT taxon_id, list_sort(list_distinct(list(region))) AS items, count(*)::BIGINT AS records
FROM kept GROUP BY taxon_id"""

BASKETS_WITH_UPDATE_TIME_SQL = "WITH" + _KEPT + """
SELECT taxon_id, list_sort(list_distinct(list(region))) AS items, count(*)::BIGINT AS records,
       any_value(updated_at) AS updated_at
FROM kept JOIN (SELECT taxon_id, max(loaded_at) AS updated_at FROM kept_current GROUP BY taxon_id)
     USING (taxon_id)
GROUP BY taxon_id"""

SYNONYM_RESOLVED_BASKETS_SQL = "WITH" + _KEPT + """,
resolved AS (
    SELECT k.*, coalesce(t.accepted_id, k.taxon_id) AS accepted_id
    FROM kept k LEFT JOIN taxa t ON t.taxon_id = k.taxon_id
)
SELECT r.accepted_id, t.name, list_sort(list_distinct(list(r.region))) AS items,
       count(DISTINCT r.taxon_id)::BIGINT AS taxa
FROM resolved r LEFT JOIN taxa t ON t.taxon_id = r.accepted_id
GROUP BY r.accepted_id, t.name"""

BASKET_SNAPSHOT_DIFF_SQL = "WITH" + _kept("old_kept", "WHERE loaded_at < TIMESTAMP '2026-01-01 00:00:00'") \
    + "," + _kept("new_kept") + """,
old_pairs AS (SELECT DISTINCT taxon_id, region FROM old_kept),
new_pairs AS (SELECT DISTINCT taxon_id, region FROM new_kept)
SELECT taxon_id, region, 'added' AS change FROM (SELECT * FROM new_pairs EXCEPT SELECT * FROM old_pairs)
UNION ALL
SELECT taxon_id, region, 'removed' FROM (SELECT * FROM old_pairs EXCEPT SELECT * FROM new_pairs)"""

_FIRST = _KEPT + """,
trusted AS (SELECT * FROM kept WHERE observed_at IS NOT NULL AND observed_at <= loaded_at),
firsts AS (
    SELECT taxon_id, region, observed_at AS first_seen, occ_id AS first_occ_id,
           count(*) OVER (PARTITION BY taxon_id, region)::BIGINT AS records,
           row_number() OVER (PARTITION BY taxon_id, region ORDER BY observed_at, occ_id) AS rn
    FROM trusted
)"""

FIRST_RECORDS_PER_REGION_SQL = "WITH" + _FIRST + """
SELECT taxon_id, region, first_seen, records, first_occ_id FROM firsts WHERE rn = 1"""

MONTHLY_NEW_ARRIVALS_SQL = "WITH" + _FIRST + """,
monthly AS (
    SELECT date_trunc('month', first_seen)::DATE AS month, region, count(*)::BIGINT AS arrivals
    FROM firsts WHERE rn = 1 GROUP BY 1, 2
)
SELECT month, region, arrivals,
       (sum(arrivals) OVER (PARTITION BY region ORDER BY month))::BIGINT AS cumulative
FROM monthly"""

TAXON_NAME_MISMATCHES_SQL = """
WITH rows AS (SELECT DISTINCT occ_id, loaded_at, taxon_id, taxon_name FROM occurrences)
SELECT r.taxon_id, r.taxon_name, t.name AS registered, count(*)::BIGINT AS rows
FROM rows r JOIN taxa t ON t.taxon_id = r.taxon_id
WHERE r.taxon_name IS NULL
   OR lower(regexp_replace(trim(r.taxon_name), '\\s+', ' ', 'g'))
      <> lower(regexp_replace(trim(t.name), '\\s+', ' ', 'g'))
GROUP BY r.taxon_id, r.taxon_name, t.name"""

ORPHAN_TAXON_IDS_SQL = """
WITH rows AS (SELECT DISTINCT * FROM occurrences)
SELECT taxon_id, count(*)::BIGINT AS rows, count(DISTINCT taxon_name)::BIGINT AS names
FROM rows
WHERE taxon_id IS NOT NULL AND taxon_id NOT IN (SELECT taxon_id FROM taxa)
GROUP BY taxon_id"""

IDENTICAL_RANGE_GROUPS_SQL = "WITH" + _KEPT + """,
b AS (SELECT taxon_id, list_sort(list_distinct(list(region))) AS items FROM kept GROUP BY taxon_id)
SELECT items, count(*)::BIGINT AS taxa, min(taxon_id) AS first_taxon_id
FROM b WHERE len(items) >= 3 GROUP BY items HAVING count(*) >= 2"""

INGEST_OCCURRENCES_SQL = """
WITH rows AS (SELECT DISTINCT * FROM occurrences),
r AS (SELECT *, lower(trim(region_code)) AS region FROM rows)
SELECT occ_id, loaded_at, taxon_id, region, status,
       CASE WHEN taxon_id IS NULL THEN 'no_taxon'
            WHEN status <> 'deleted' AND (region IS NULL OR region NOT IN (SELECT code FROM territories))
                 THEN 'bad_region'
            WHEN status <> 'deleted' AND (observed_at IS NULL OR observed_at > loaded_at)
                 THEN 'bad_time'
       END AS reason
FROM r"""

ITEMSET_SUPPORT_DRIFT_SQL = "WITH" + _KEPT + """,
dated AS (
    SELECT DISTINCT taxon_id, region, observed_at >= TIMESTAMP '2021-01-01' AS late
    FROM kept WHERE observed_at IS NOT NULL
),
n AS (SELECT late, count(DISTINCT taxon_id) AS n FROM dated GROUP BY late),
pair_counts AS (
    SELECT a.late, a.region AS code_a, b.region AS code_b, count(*) AS together
    FROM dated a JOIN dated b ON a.late = b.late AND a.taxon_id = b.taxon_id AND a.region < b.region
    GROUP BY 1, 2, 3
),
s AS (SELECT p.late, code_a, code_b, together::DOUBLE / n.n::DOUBLE AS support
      FROM pair_counts p JOIN n ON n.late = p.late),
e AS (SELECT code_a, code_b, support FROM s WHERE NOT late),
l AS (SELECT code_a, code_b, support FROM s WHERE late),
j AS (
    SELECT coalesce(e.code_a, l.code_a) AS code_a, coalesce(e.code_b, l.code_b) AS code_b,
           coalesce(e.support, 0.0) AS support_early, coalesce(l.support, 0.0) AS support_late
    FROM e FULL OUTER JOIN l ON e.code_a = l.code_a AND e.code_b = l.code_b
)
SELECT code_a, code_b, support_early, support_late, support_late - support_early AS delta
FROM j WHERE support_early >= 0.01 OR support_late >= 0.01"""

APPROX_TOP_REGIONS_EXACT_SQL = """
WITH counts AS (
    SELECT lower(trim(region_code)) AS region, count(*)::BIGINT AS count_est
    FROM occurrences WHERE lower(trim(region_code)) IN (SELECT code FROM territories)
    GROUP BY 1
)
SELECT rank, region, count_est FROM (
    SELECT (row_number() OVER (ORDER BY count_est DESC, region))::INTEGER AS rank, region, count_est
    FROM counts
) WHERE rank <= 10"""

DISTINCT_RECORD_VERSIONS_SQL = """
SELECT DISTINCT occ_id, loaded_at, taxon_id, taxon_name, region_code, observed_at, status, source, remarks
FROM occurrences"""

REGION_TAXA_COUNTS_SQL = "WITH" + _KEPT + """
SELECT t.code, count(DISTINCT k.taxon_id)::BIGINT AS taxa, count(k.occ_id)::BIGINT AS records
FROM territories t LEFT JOIN kept k ON k.region = t.code
GROUP BY t.code"""

REGION_DAILY_COUNTS_SQL = """
WITH q AS (
    SELECT *, lower(trim(region_code)) AS region FROM occurrences
    WHERE status = 'present' AND taxon_id IS NOT NULL AND observed_at IS NOT NULL
      AND observed_at <= loaded_at
      AND lower(trim(region_code)) IN (SELECT code FROM territories)
)
SELECT observed_at::DATE AS day, region, count(DISTINCT occ_id)::BIGINT AS records,
       count(DISTINCT taxon_id)::BIGINT AS taxa
FROM q WHERE observed_at >= loaded_at - INTERVAL 365 DAY
GROUP BY 1, 2"""

ORACLES = {
    "read_baskets": READ_BASKETS_SQL,
    "basket_ids": BASKET_IDS_SQL,
    "entity_domain": ENTITY_DOMAIN_SQL,
    "render_lines": RENDERED_LINES_SQL,
    "feature_vocabulary": FEATURE_VOCABULARY_SQL,
    "baskets_containing": BASKETS_CONTAINING_FIRST_CODE_SQL,
    "entity_vector": ENTITY_VECTOR_OF_FIRST_CODE_SQL,
    "basket_count": BASKET_COUNT_SQL,
    "item_frequencies": ITEM_FREQUENCIES_SQL,
    "basket_size_histogram": BASKET_SIZE_HISTOGRAM_SQL,
    "duplicate_basket_names": DUPLICATE_BASKET_NAMES_SQL,
    "out_of_domain_items": OUT_OF_DOMAIN_ITEMS_SQL,
    "basket_quality_report": BASKET_QUALITY_REPORT_SQL,
    "pair_cooccurrence_counts": PAIR_COOCCURRENCE_COUNTS_SQL,
    "head_baskets_report": HEAD_BASKETS_REPORT_SQL,
    "ingest_basket_lines": INGEST_BASKET_LINES_SQL,
    "entity_vectors": ENTITY_VECTORS_SQL,
    "entity_sizes": ENTITY_SIZES_SQL,
    "squared_distance_all_pairs": SQUARED_DISTANCE_ALL_PAIRS_SQL,
    "region_jaccard_all_pairs": REGION_JACCARD_ALL_PAIRS_SQL,
    "nearest_territory": NEAREST_TERRITORY_SQL,
    "membership_report": MEMBERSHIP_REPORT_SQL,
    "distance_report": DISTANCE_REPORT_SQL,
    "seed_centroids": SEED_CENTROIDS_K3_SEED124_SQL,
    "occurrence_latest_versions": OCCURRENCE_LATEST_VERSIONS_SQL,
    "occurrence_baskets": OCCURRENCE_BASKETS_SQL,
    "synonym_resolved_baskets": SYNONYM_RESOLVED_BASKETS_SQL,
    "basket_snapshot_diff": BASKET_SNAPSHOT_DIFF_SQL,
    "first_records_per_region": FIRST_RECORDS_PER_REGION_SQL,
    "monthly_new_arrivals": MONTHLY_NEW_ARRIVALS_SQL,
    "taxon_name_mismatches": TAXON_NAME_MISMATCHES_SQL,
    "orphan_taxon_ids": ORPHAN_TAXON_IDS_SQL,
    "identical_range_groups": IDENTICAL_RANGE_GROUPS_SQL,
    "ingest_occurrences": INGEST_OCCURRENCES_SQL,
    "itemset_support_drift": ITEMSET_SUPPORT_DRIFT_SQL,
    "approx_top_regions": APPROX_TOP_REGIONS_EXACT_SQL,
    "basket_upsert": BASKETS_WITH_UPDATE_TIME_SQL,
    "occurrence_stream_baskets": OCCURRENCE_BASKETS_SQL,
    "stream_dedup_occurrences": DISTINCT_RECORD_VERSIONS_SQL,
    "stream_region_taxa_counts": REGION_TAXA_COUNTS_SQL,
    "stream_region_daily_counts": REGION_DAILY_COUNTS_SQL,
}

# ------------------------------------------------------------------ mining

# Deepest item-set size the level-wise statements search; larger frequent sets
# would be missed, so tests keep thresholds where sets stay smaller.
_DEPTH = 8


def _frequent(baskets: str, support: str) -> str:
    """CTEs ending in ``fi(g, items, freq)``: frequent item sets of ``mb(g, bid, items)``.

    A set of size k+1 is found by extending its first k items (sorted), which are
    frequent themselves, with a larger item of the same basket; counts are exact.
    ``thr`` holds ceil(s * N) per group g, N counting every basket.
    """
    parts = [baskets,
             "bi AS (SELECT DISTINCT g, bid, unnest(items) AS item FROM mb)",
             f"thr AS (SELECT g, count(*) AS n, ceil({support}::DOUBLE * count(*)::DOUBLE) AS t "
             "FROM mb GROUP BY g)",
             "c1 AS (SELECT g, [item] AS items, bid FROM bi)"]
    for k in range(1, _DEPTH + 1):
        if k > 1:
            parts.append(f"c{k} AS (SELECT o.g, list_append(o.items, bi.item) AS items, o.bid "
                         f"FROM o{k - 1} o JOIN bi ON bi.g IS NOT DISTINCT FROM o.g "
                         f"AND bi.bid IS NOT DISTINCT FROM o.bid AND bi.item > o.items[-1])")
        parts.append(f"l{k} AS (SELECT c.g, c.items, count(*)::BIGINT AS freq FROM c{k} c "
                     f"JOIN thr ON thr.g IS NOT DISTINCT FROM c.g GROUP BY c.g, c.items, thr.t "
                     f"HAVING count(*) >= thr.t)")
        parts.append(f"o{k} AS (SELECT c.* FROM c{k} c SEMI JOIN l{k} l "
                     f"ON l.g IS NOT DISTINCT FROM c.g AND l.items = c.items)")
    parts.append("fi AS (" + " UNION ALL ".join(f"SELECT * FROM l{k}" for k in range(1, _DEPTH + 1)) + ")")
    return "WITH " + ",\n".join(parts)


def _rules(confidence: str) -> str:
    """CTE ``rules(g, antecedent, consequent, confidence, union_freq, cfreq, n)`` over ``fi``."""
    return f""",
splits AS (SELECT g, items AS u, freq AS uf, unnest(items) AS b FROM fi WHERE len(items) >= 2),
rules AS (
    SELECT s.g, a.items AS antecedent, [s.b] AS consequent,
           s.uf::DOUBLE / a.freq::DOUBLE AS confidence, s.uf AS union_freq, c.freq AS cfreq, thr.n
    FROM splits s
    JOIN fi a ON a.g IS NOT DISTINCT FROM s.g AND a.items = list_filter(s.u, lambda i: i <> s.b)
    JOIN fi c ON c.g IS NOT DISTINCT FROM s.g AND c.items = [s.b]
    JOIN thr ON thr.g IS NOT DISTINCT FROM s.g
    WHERE s.uf::DOUBLE / a.freq::DOUBLE >= {confidence}
)"""


_CHECKLIST_BASKETS = """mb AS (
    SELECT 0 AS g, row_number() OVER () AS bid, string_split(value, ',')[2:] AS items FROM basket_lines
)"""

_CHECKLIST_FI = _frequent(_CHECKLIST_BASKETS, "0.1")
_CHECKLIST_RULES = _CHECKLIST_FI + _rules("0.3")
_INTEREST = "abs(confidence - cfreq::DOUBLE / n::DOUBLE)"

FREQUENT_ITEMSETS_SQL = _CHECKLIST_FI + "\nSELECT items, freq FROM fi"

ASSOCIATION_RULES_SQL = _CHECKLIST_RULES + "\nSELECT antecedent, consequent, confidence FROM rules"

RULE_INTEREST_SQL = _CHECKLIST_RULES + f"""
SELECT antecedent, consequent, confidence, consequent AS items, cfreq AS freq, {_INTEREST} AS interest
FROM rules"""

RULES_WITH_LIFT_SQL = _CHECKLIST_RULES + """
SELECT antecedent, consequent, confidence, union_freq::DOUBLE / n::DOUBLE AS support,
       confidence / (cfreq::DOUBLE / n::DOUBLE) AS lift
FROM rules"""

CLOSED_ITEMSETS_SQL = _CHECKLIST_FI + """
SELECT x.items, x.freq, len(x.items)::INTEGER AS size FROM fi x
WHERE NOT EXISTS (SELECT 1 FROM fi y WHERE len(y.items) > len(x.items)
                  AND list_has_all(y.items, x.items) AND y.freq = x.freq)"""

MAXIMAL_ITEMSETS_SQL = _CHECKLIST_FI + """
SELECT x.items, x.freq, len(x.items)::INTEGER AS size FROM fi x
WHERE NOT EXISTS (SELECT 1 FROM fi y WHERE len(y.items) > len(x.items) AND list_has_all(y.items, x.items))"""

TOP_ITEMSETS_PER_SIZE_SQL = _CHECKLIST_FI + """
SELECT size, rank, items, freq FROM (
    SELECT len(items)::INTEGER AS size,
           (row_number() OVER (PARTITION BY len(items) ORDER BY freq DESC, items))::INTEGER AS rank,
           items, freq
    FROM fi
) WHERE rank <= 10"""

TOP_RULES_PER_CONSEQUENT_SQL = _CHECKLIST_RULES + """
SELECT consequent, rank, antecedent, confidence FROM (
    SELECT consequent[1] AS consequent,
           (row_number() OVER (PARTITION BY consequent[1]
                               ORDER BY confidence DESC, len(antecedent), antecedent))::INTEGER AS rank,
           antecedent, confidence
    FROM rules
) WHERE rank <= 5"""

TOP_ITEMSETS_REPORT_SQL = _CHECKLIST_FI + """
SELECT rank, items, freq, """ + _LIST_TEXT.format("items") + """ || ',' || freq::VARCHAR AS line FROM (
    SELECT (row_number() OVER (ORDER BY len(items) DESC, freq DESC, items))::INTEGER AS rank, items, freq
    FROM fi
) WHERE rank <= 15"""

TOP_RULES_REPORT_SQL = _CHECKLIST_RULES + """
SELECT rank, antecedent, consequent, confidence,
       """ + _LIST_TEXT.format("antecedent") + " || ',' || " + _LIST_TEXT.format("consequent") + """
       || ',' || confidence::VARCHAR AS line
FROM (
    SELECT (row_number() OVER (ORDER BY len(antecedent) DESC, confidence DESC, antecedent, consequent))::INTEGER
           AS rank, antecedent, consequent, confidence
    FROM rules
) WHERE rank <= 15"""

TOP_INTEREST_REPORT_SQL = _CHECKLIST_RULES + f""",
scored AS (SELECT antecedent, consequent, confidence, cfreq AS freq, {_INTEREST} AS interest FROM rules)
SELECT rank, antecedent, consequent, confidence, consequent AS items, freq, interest,
       """ + _LIST_TEXT.format("antecedent") + " || ',' || " + _LIST_TEXT.format("consequent") + """
       || ',' || confidence::VARCHAR || ',' || """ + _LIST_TEXT.format("consequent") + """
       || ',' || freq::VARCHAR || ',' || interest::VARCHAR AS line
FROM (
    SELECT (row_number() OVER (ORDER BY len(antecedent) DESC, interest DESC, antecedent, consequent))::INTEGER
           AS rank, *
    FROM scored
) WHERE rank <= 15"""

TOP_RULES_BY_LIFT_SQL = _CHECKLIST_RULES + """,
lifted AS (SELECT antecedent, consequent, confidence, confidence / (cfreq::DOUBLE / n::DOUBLE) AS lift FROM rules)
SELECT rank, antecedent, consequent, confidence, lift FROM (
    SELECT (row_number() OVER (ORDER BY lift DESC, confidence DESC, antecedent, consequent))::INTEGER AS rank, *
    FROM lifted
) WHERE rank <= 20"""

RULE_RECOMMENDATIONS_SQL = _CHECKLIST_RULES + """,
lines AS (SELECT file_name, line_no, string_split(value, ',')[2:] AS items FROM basket_lines),
fired AS (
    SELECT l.file_name, l.line_no, r.consequent[1] AS b FROM lines l JOIN rules r
      ON list_has_all(l.items, r.antecedent) AND NOT list_contains(l.items, r.consequent[1])
)
SELECT file_name, line_no, list_sort(list_distinct(list(b))) AS predicted FROM fired GROUP BY 1, 2"""

MINED_ITEMSET_TABLE_SQL = _CHECKLIST_FI + """
SELECT items, freq, len(items)::INTEGER AS size, thr.n::BIGINT AS n, 0.1::DOUBLE AS min_support
FROM fi JOIN thr USING (g)"""

COUNTRY_LEVEL_RULES_SQL = _frequent("""lines AS (
    SELECT row_number() OVER () AS bid, string_split(value, ',')[2:] AS items FROM basket_lines
),
li AS (SELECT bid, unnest(items) AS item FROM lines),
mb AS (
    SELECT 0 AS g, l.bid, list(DISTINCT t.country) FILTER (WHERE t.country IS NOT NULL) AS items
    FROM lines l LEFT JOIN li ON li.bid = l.bid LEFT JOIN territories t ON t.code = li.item
    GROUP BY l.bid
)""", "0.1") + _rules("0.3") + f"""
SELECT antecedent, consequent, confidence, cfreq AS freq, {_INTEREST} AS interest FROM rules"""

NATION_RETURN_INTEREST_SQL = _frequent("""mb AS (
    SELECT 0 AS g, l_partkey AS bid, list(DISTINCT n_name) AS items
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
    JOIN nation ON c_nationkey = n_nationkey
    WHERE l_returnflag = 'R'
    GROUP BY l_partkey
)""", "0.03") + _rules("0.3") + f""",
scored AS (SELECT antecedent, consequent, confidence, cfreq AS freq, {_INTEREST} AS interest FROM rules)
SELECT rank, antecedent, consequent, confidence, freq, interest FROM (
    SELECT (row_number() OVER (ORDER BY len(antecedent) DESC, interest DESC, antecedent, consequent))::INTEGER
           AS rank, *
    FROM scored
) WHERE rank <= 15"""


GENUS_LEVEL_ITEMSETS_SQL = _frequent(_KEPT + """,
mb AS (
    SELECT 0 AS g, t.genus AS bid, list(DISTINCT k.region) AS items
    FROM kept k JOIN taxa t ON t.taxon_id = k.taxon_id GROUP BY t.genus
)""", "0.1") + "\nSELECT items, freq FROM fi"

ITEMSETS_PER_SOURCE_SQL = _frequent(_KEPT + """,
mb AS (SELECT source AS g, taxon_id AS bid, list(DISTINCT region) AS items FROM kept GROUP BY source, taxon_id)""",
                                    "0.01") + """
SELECT fi.g AS source, items, freq, thr.n::BIGINT AS n FROM fi JOIN thr ON thr.g IS NOT DISTINCT FROM fi.g"""

OCCURRENCE_ITEMSETS_SQL = _frequent(_KEPT + """,
mb AS (SELECT 0 AS g, taxon_id AS bid, list(DISTINCT region) AS items FROM kept GROUP BY taxon_id)""",
                                    "0.01") + """
SELECT items, freq, thr.n::BIGINT AS n FROM fi JOIN thr USING (g)"""

CHECKLIST_FEED_COVERAGE_SQL = "WITH" + _INCIDENCE + "," + _KEPT + """,
feed AS (SELECT region AS code, count(DISTINCT taxon_id) AS feed_taxa, count(*) AS feed_records
         FROM kept GROUP BY region)
SELECT s.pos, s.code, s.size AS names, coalesce(f.feed_taxa, 0)::BIGINT AS feed_taxa,
       coalesce(f.feed_records, 0)::BIGINT AS feed_records,
       CASE WHEN s.size > 0 THEN coalesce(f.feed_taxa, 0)::DOUBLE / s.size::DOUBLE END AS ratio
FROM sizes s LEFT JOIN feed f ON f.code = s.code"""

ORACLES.update({
    "checklist_feed_coverage": CHECKLIST_FEED_COVERAGE_SQL,
    "frequent_itemsets": FREQUENT_ITEMSETS_SQL,
    "association_rules": ASSOCIATION_RULES_SQL,
    "rule_interest": RULE_INTEREST_SQL,
    "rules_with_lift": RULES_WITH_LIFT_SQL,
    "closed_itemsets": CLOSED_ITEMSETS_SQL,
    "maximal_itemsets": MAXIMAL_ITEMSETS_SQL,
    "top_itemsets_per_size": TOP_ITEMSETS_PER_SIZE_SQL,
    "top_rules_per_consequent": TOP_RULES_PER_CONSEQUENT_SQL,
    "top_itemsets_report": TOP_ITEMSETS_REPORT_SQL,
    "top_rules_report": TOP_RULES_REPORT_SQL,
    "top_interest_report": TOP_INTEREST_REPORT_SQL,
    "top_rules_by_lift": TOP_RULES_BY_LIFT_SQL,
    "rule_recommendations": RULE_RECOMMENDATIONS_SQL,
    "mining_results_write": MINED_ITEMSET_TABLE_SQL,
    "country_level_rules": COUNTRY_LEVEL_RULES_SQL,
    "nation_return_interest": NATION_RETURN_INTEREST_SQL,
    "genus_level_itemsets": GENUS_LEVEL_ITEMSETS_SQL,
    "itemsets_per_source": ITEMSETS_PER_SOURCE_SQL,
    "incremental_itemset_refresh": OCCURRENCE_ITEMSETS_SQL,
})

SURVEY_COMPLETENESS_SQL = "WITH" + _KEPT + """,
counts AS (SELECT region, taxon_id, count(*) AS n FROM kept GROUP BY region, taxon_id),
seen AS (
    SELECT region, sum(n)::BIGINT AS records, count(*) AS taxa,
           count(*) FILTER (n = 1) AS singletons, count(*) FILTER (n = 2) AS doubletons
    FROM counts GROUP BY region
)
SELECT code, coalesce(records, 0), coalesce(taxa, 0), coalesce(singletons, 0), coalesce(doubletons, 0),
       coalesce(taxa + singletons * (singletons - 1) / (2.0 * (doubletons + 1)), 0)::DOUBLE AS taxa_est,
       (taxa / (taxa + singletons * (singletons - 1) / (2.0 * (doubletons + 1))))::DOUBLE AS completeness
FROM territories LEFT JOIN seen ON region = code"""

_KM = """2 * 6371.0 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
    + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))"""

SIMILARITY_BY_DISTANCE_SQL = "WITH" + _INCIDENCE + f""",
near AS (
    SELECT {_KM} AS km, overlap / (size_a + size_b - overlap) AS jaccard
    FROM pairs JOIN territories a ON a.code = code_a JOIN territories b ON b.code = code_b
    WHERE size_a + size_b > 0
)
SELECT (floor(km / 500) * 500)::INT AS band_km, count(*) AS pairs, avg(jaccard) AS mean_jaccard
FROM near GROUP BY 1"""

RANGE_OUTLIERS_SQL = "WITH" + _KEPT + f""",
ranges AS (SELECT DISTINCT taxon_id, region FROM kept),
others AS (
    SELECT x.taxon_id, x.region, y.region AS nearest, {_KM} AS km
    FROM ranges x JOIN ranges y ON x.taxon_id = y.taxon_id AND x.region <> y.region
    JOIN territories a ON a.code = x.region JOIN territories b ON b.code = y.region
),
nearest AS (
    SELECT * FROM others QUALIFY row_number() OVER (PARTITION BY taxon_id, region ORDER BY km, nearest) = 1
)
SELECT occ_id, taxon_id, region, nearest, km FROM kept JOIN nearest USING (taxon_id, region) WHERE km > 2000"""

ORACLES.update({
    "survey_completeness": SURVEY_COMPLETENESS_SQL,
    "similarity_by_distance": SIMILARITY_BY_DISTANCE_SQL,
    "range_outliers": RANGE_OUTLIERS_SQL,
})
