"""DuckDB SQL that states what several jobs return, for testing them.

Each constant is one query over views named after the input tables
(``vcf_lines``, ``vcf_files``, ``requests``, ``assemblies``).  The SQL is a
second, independent statement of the same rules; it is not used by the
jobs themselves.
"""

from __future__ import annotations

# White space per the lake's text rules, as an RE2 character class.
_WS = r"[ \t\n\v\f\r]"

# Data lines split into their fields.
_SCAN = rf"""
scan AS (
  SELECT file_path, line,
         string_split(line, chr(9)) AS f
  FROM {{src}}
  WHERE NOT starts_with(line, '#') AND NOT regexp_matches(line, '^{_WS}*$')
),
raw AS (
  SELECT file_path, line,
         nullif(f[1], '') AS contig, nullif(f[2], '') AS pos_text, nullif(f[3], '') AS id,
         nullif(f[4], '') AS ref, nullif(f[5], '') AS alt, nullif(f[6], '') AS qual,
         nullif(f[7], '') AS filters, nullif(f[8], '') AS info, nullif(f[9], '') AS format,
         nullif(f[10], '') AS sample_field, len(f) AS n_fields
  FROM scan
)"""

_SCAN_T = _SCAN
_SCAN = _SCAN_T.replace("{src}", "vcf_lines")

# Typed calls.
_CALLS_T = (
    _SCAN_T
    + rf""",
calls0 AS (
  SELECT file_path, line, n_fields, pos_text,
         split_part(regexp_extract(file_path, '[^/]*$'), '.', 1) AS sample_id,
         string_split(file_path, '/')[-2] AS assembly,
         contig,
         split_part(contig, '_', 1) AS chrom,
         CASE WHEN regexp_matches(pos_text, '^{_WS}*[+-]?[0-9]+{_WS}*$')
              THEN TRY_CAST(regexp_extract(pos_text, '[+-]?[0-9]+') AS INTEGER) END AS pos,
         ref, alt, sample_field,
         coalesce(starts_with(sample_field, '1/1'), false) AS is_hom
  FROM raw
),
calls AS (
  SELECT *, CAST(floor(pos / 1000000) AS INTEGER) AS pos_bucket FROM calls0
),
ccalls AS (
  SELECT * FROM calls WHERE assembly IN (SELECT assembly FROM assemblies)
),
alleles AS (
  SELECT assembly, chrom, pos, ref, alt,
         list_sort(list_distinct(list(sample_id) FILTER (WHERE is_hom))) AS hom,
         list_sort(list_distinct(list(sample_id) FILTER (WHERE NOT is_hom))) AS het
  FROM ccalls
  GROUP BY ALL
)"""
)
_CALLS = _CALLS_T.replace("{src}", "vcf_lines")

VCF_SCAN_SQL = (
    "WITH "
    + _SCAN
    + """
SELECT file_path, contig, pos_text, id, ref, alt, qual, filters, info, format, sample_field FROM raw"""
)

CALL_TABLE_SQL = (
    "WITH "
    + _CALLS
    + """
SELECT file_path, sample_id, assembly, contig, chrom, pos, pos_bucket, ref, alt, sample_field, is_hom
FROM calls"""
)

ALLELE_CARRIERS_SQL = (
    "WITH "
    + _CALLS
    + """
SELECT assembly, chrom, pos, ref, alt, coalesce(hom, []) AS hom, coalesce(het, []) AS het FROM alleles"""
)

SAMPLE_CARRIED_ALLELES_SQL = (
    "WITH "
    + _CALLS
    + """
SELECT assembly, sample_id, chrom, pos, ref, alt,
       CASE WHEN bool_and(is_hom) THEN 'hom' WHEN NOT bool_or(is_hom) THEN 'het' ELSE 'both' END AS zygosity
FROM ccalls GROUP BY assembly, sample_id, chrom, pos, ref, alt"""
)

ALLELE_CARRIER_COUNTS_SQL = (
    "WITH "
    + _CALLS
    + """,
cohort AS (SELECT assembly, count(DISTINCT sample_id) AS cohort FROM ccalls GROUP BY assembly)
SELECT a.assembly, chrom, pos, ref, alt,
       CAST(len(coalesce(hom, [])) AS INTEGER) AS n_hom,
       CAST(len(coalesce(het, [])) AS INTEGER) AS n_het,
       CAST(len(list_distinct(list_concat(coalesce(hom, []), coalesce(het, [])))) AS INTEGER) AS n_carriers,
       CAST(c.cohort AS BIGINT) AS cohort,
       len(list_distinct(list_concat(coalesce(hom, []), coalesce(het, [])))) / c.cohort AS carrier_fraction
FROM alleles a JOIN cohort c ON a.assembly = c.assembly"""
)

PRIVATE_ALLELES_SQL = (
    "WITH "
    + _CALLS
    + """,
m AS (
  SELECT assembly, chrom, pos, ref, alt,
         unnest(list_distinct(list_concat(coalesce(hom, []), coalesce(het, [])))) AS sample_id,
         len(list_distinct(list_concat(coalesce(hom, []), coalesce(het, [])))) AS n
  FROM alleles
)
SELECT assembly, sample_id, CAST(sum(CASE WHEN n = 1 THEN 1 ELSE 0 END) AS BIGINT) AS private_alleles,
       count(*) AS carried_alleles
FROM m GROUP BY assembly, sample_id"""
)

SHARED_ALLELE_PAIRS_SQL = (
    "WITH "
    + _CALLS
    + """,
m AS (
  SELECT DISTINCT assembly, chrom, pos, ref, alt, sample_id FROM ccalls
),
tot AS (SELECT assembly, sample_id, count(*) AS n FROM m GROUP BY ALL),
pairs AS (
  SELECT a.assembly, a.sample_id AS sample_a, b.sample_id AS sample_b, count(*) AS shared
  FROM m a JOIN m b
    ON a.assembly = b.assembly AND a.chrom IS NOT DISTINCT FROM b.chrom AND a.pos IS NOT DISTINCT FROM b.pos
   AND a.ref IS NOT DISTINCT FROM b.ref AND a.alt IS NOT DISTINCT FROM b.alt AND a.sample_id < b.sample_id
  GROUP BY ALL
)
SELECT p.assembly, sample_a, sample_b, shared, ta.n AS a_alleles, tb.n AS b_alleles,
       shared / (ta.n + tb.n - shared) AS jaccard
FROM pairs p
JOIN tot ta ON ta.assembly = p.assembly AND ta.sample_id = p.sample_a
JOIN tot tb ON tb.assembly = p.assembly AND tb.sample_id = p.sample_b"""
)

BUCKET_DENSITY_SQL = (
    "WITH "
    + _CALLS
    + """,
per_allele AS (
  SELECT assembly, chrom, pos_bucket, pos, ref, alt, count(DISTINCT sample_id) AS c FROM ccalls GROUP BY ALL
),
widest AS (SELECT assembly, chrom, pos_bucket, max(c) AS max_carriers, count(*) AS alleles,
                  count(DISTINCT pos) + max(CASE WHEN pos IS NULL THEN 1 ELSE 0 END) AS loci
           FROM per_allele GROUP BY ALL),
per_bucket AS (SELECT assembly, chrom, pos_bucket, count(*) AS calls, count(DISTINCT sample_id) AS samples
               FROM ccalls GROUP BY ALL)
SELECT b.assembly, b.chrom, b.pos_bucket, CAST(w.loci AS BIGINT) AS loci, w.alleles, b.calls, b.samples,
       CAST(w.max_carriers AS BIGINT) AS max_carriers
FROM per_bucket b JOIN widest w
  ON b.assembly = w.assembly AND b.chrom IS NOT DISTINCT FROM w.chrom
 AND b.pos_bucket IS NOT DISTINCT FROM w.pos_bucket"""
)

DUPLICATE_CALLS_SQL = (
    "WITH "
    + _SCAN
    + """
SELECT file_path, line, count(*) AS copies FROM scan GROUP BY file_path, line HAVING count(*) >= 2"""
)

LINE_QUARANTINE_SQL = (
    "WITH "
    + _CALLS
    + """
SELECT file_path, line, contig, pos_text,
       CASE WHEN n_fields < 10 THEN 'short'
            WHEN n_fields > 10 THEN 'extra_fields'
            WHEN pos IS NULL THEN 'bad_position'
            WHEN chrom IS NULL OR chrom NOT IN ('chr1','chr2','chr3','chr4','chr5','chr6','chr7','chr8','chr9','chr10',
                'chr11','chr12','chr13','chr14','chr15','chr16','chr17','chr18','chr19','chr20','chr21','chr22','chr23',
                'chrX','chrY','chrM') THEN 'unqueryable_chrom' END AS reason
FROM calls
WHERE n_fields <> 10 OR pos IS NULL OR chrom IS NULL OR chrom NOT IN ('chr1','chr2','chr3','chr4','chr5','chr6',
      'chr7','chr8','chr9','chr10','chr11','chr12','chr13','chr14','chr15','chr16','chr17','chr18','chr19','chr20',
      'chr21','chr22','chr23','chrX','chrY','chrM')"""
)

MULTI_FILE_SAMPLES_SQL = """
WITH f AS (
  SELECT DISTINCT string_split(file_path, '/')[-2] AS assembly,
         split_part(regexp_extract(file_path, '[^/]*$'), '.', 1) AS sample_id, file_path
  FROM vcf_lines
)
SELECT assembly, sample_id, CAST(count(*) AS INTEGER) AS n_files, list_sort(list(file_path)) AS files
FROM f GROUP BY assembly, sample_id HAVING count(*) >= 2"""

GENOTYPE_FIELD_PROFILE_SQL = (
    "WITH "
    + _CALLS
    + """
SELECT assembly, split_part(sample_field, ':', 1) AS genotype, count(*) AS calls,
       count(DISTINCT sample_id) AS samples,
       coalesce(starts_with(split_part(sample_field, ':', 1), '1/1'), false) AS is_hom
FROM calls GROUP BY ALL"""
)

SAMPLE_CALL_SUMMARY_SQL = (
    "WITH "
    + _CALLS
    + """
SELECT assembly, sample_id,
       count(DISTINCT file_path) AS files,
       count(*) AS calls,
       CAST(sum(CASE WHEN is_hom THEN 1 ELSE 0 END) AS BIGINT) AS hom_calls,
       CAST(sum(CASE WHEN is_hom THEN 0 ELSE 1 END) AS BIGINT) AS het_calls,
       CAST(sum(CASE WHEN pos IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_pos_calls,
       CAST(sum(CASE WHEN contains(contig, '_') THEN 1 ELSE 0 END) AS BIGINT) AS folded_calls,
       CAST(sum(CASE WHEN contains(alt, ',') THEN 1 ELSE 0 END) AS BIGINT) AS multiallelic_calls,
       count(DISTINCT (chrom, pos, ref, alt)) AS distinct_alleles
FROM calls GROUP BY assembly, sample_id"""
)

CROSS_ASSEMBLY_SAMPLES_SQL = (
    "WITH "
    + _CALLS
    + """
SELECT sample_id,
       count(*) FILTER (WHERE assembly = 'hg19') AS hg19_calls,
       count(*) FILTER (WHERE assembly = 'hg38') AS hg38_calls,
       count(DISTINCT file_path) FILTER (WHERE assembly = 'hg19') AS hg19_files,
       count(DISTINCT file_path) FILTER (WHERE assembly = 'hg38') AS hg38_files
FROM calls GROUP BY sample_id
HAVING count(*) FILTER (WHERE assembly = 'hg19') > 0 AND count(*) FILTER (WHERE assembly = 'hg38') > 0"""
)

MANIFEST_RECONCILE_SQL = """
WITH present AS (SELECT DISTINCT file_path FROM vcf_lines),
arr AS (
  SELECT file_path, count(*) AS arrivals, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
         min(import_batch) AS first_batch, count(DISTINCT landed_at) AS landings
  FROM vcf_files GROUP BY file_path
),
allp AS (SELECT file_path FROM present UNION SELECT file_path FROM arr)
SELECT a.file_path,
       p.file_path IS NOT NULL AS in_lines,
       coalesce(r.arrivals, 0) AS arrivals,
       r.first_landed_at, r.last_landed_at, CAST(r.first_batch AS INTEGER) AS first_batch,
       CASE WHEN coalesce(r.arrivals, 0) > 0 AND p.file_path IS NULL THEN 'never_arrived'
            WHEN p.file_path IS NOT NULL AND coalesce(r.arrivals, 0) = 0 THEN 'unlogged'
            WHEN coalesce(r.landings, 0) >= 2 THEN 'redelivered'
            ELSE 'ok' END AS state
FROM allp a LEFT JOIN present p ON a.file_path = p.file_path LEFT JOIN arr r ON a.file_path = r.file_path"""

# Request parsing, shared by the request-log queries.
_PARSED = r"""
parsed0 AS (
  SELECT *, lower(query) AS q,
         regexp_extract(lower(query),
           '^[ \t\n\v\f\r]*([0-9a-z]+)[ \t\n\v\f\r]*:[ \t\n\v\f\r]*(\+?[0-9]+)[ \t\n\v\f\r]*(?:-[ \t\n\v\f\r]*(\+?[0-9]+)[ \t\n\v\f\r]*)?-*[ \t\n\v\f\r]*:*$',
           ['tok', 'p1', 'p2']) AS m,
         regexp_full_match(lower(query),
           '[ \t\n\v\f\r]*([0-9a-z]+)[ \t\n\v\f\r]*:[ \t\n\v\f\r]*(\+?[0-9]+)[ \t\n\v\f\r]*(?:-[ \t\n\v\f\r]*(\+?[0-9]+)[ \t\n\v\f\r]*)?-*[ \t\n\v\f\r]*:*') AS ok
  FROM requests
),
parsed1 AS (
  SELECT *,
         TRY_CAST(ltrim(m.p1, '+') AS INTEGER) AS lo0,
         CASE WHEN m.p2 <> '' THEN TRY_CAST(ltrim(m.p2, '+') AS INTEGER) END AS hi0
  FROM parsed0
),
parsed AS (
  SELECT request_id, received_at, assembly, query,
         CASE WHEN coalesce(ok, false) AND m.tok IN ('1','2','3','4','5','6','7','8','9','10','11','12','13','14','15',
                   '16','17','18','19','20','21','22','23','x','y','m')
                   AND lo0 IS NOT NULL AND (m.p2 = '' OR hi0 IS NOT NULL)
              THEN CASE WHEN m.p2 <> '' THEN 'range' ELSE 'point' END
              ELSE 'invalid' END AS kind,
         m, lo0, hi0
  FROM parsed1
),
req AS (
  SELECT request_id, received_at, assembly, query, kind,
         CASE WHEN kind <> 'invalid' THEN 'chr' || upper(m.tok) END AS chrom,
         CASE WHEN kind <> 'invalid' THEN lo0 END AS lo,
         CASE WHEN kind = 'range' THEN hi0 END AS hi
  FROM parsed
)"""

REQUEST_PARSE_SQL = "WITH " + _PARSED + "\nSELECT request_id, kind, chrom, lo, hi FROM req"

DISTINCT_REQUEST_KEYS_SQL = (
    "WITH "
    + _PARSED
    + """
SELECT assembly, kind, chrom, lo, hi, count(*) AS requests, min(request_id) AS first_id,
       min(received_at) AS first_at, max(received_at) AS last_at
FROM req WHERE kind <> 'invalid' AND assembly IN (SELECT assembly FROM assemblies)
GROUP BY ALL"""
)

TOP_REQUESTED_LOCI_SQL = (
    "WITH "
    + _PARSED
    + """,
c AS (
  SELECT assembly, chrom, lo AS pos, count(*) AS requests FROM req
  WHERE kind = 'point' AND assembly IN (SELECT assembly FROM assemblies) GROUP BY ALL
),
r AS (SELECT *, row_number() OVER (PARTITION BY assembly ORDER BY requests DESC, chrom, pos) AS rank FROM c)
SELECT assembly, CAST(rank AS INTEGER) AS rank, chrom, pos, requests FROM r WHERE rank <= 10"""
)

REQUEST_LATENESS_SQL = """
WITH w AS (
  SELECT request_id, received_at,
         max(received_at) OVER (ORDER BY request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM requests
)
SELECT request_id, received_at, prior_max,
       epoch_us(prior_max) - epoch_us(received_at) AS lateness_us
FROM w WHERE received_at < prior_max"""

IMPORT_STATUS_COUNTS_SQL = (
    "WITH "
    + _SCAN
    + """,
r AS (SELECT *, string_split(file_path, '/')[-2] AS assembly FROM raw)
SELECT a.assembly,
       count(DISTINCT (r.contig, r.pos_text)) FILTER (WHERE r.contig IS NOT NULL AND r.pos_text IS NOT NULL)
         AS coordinates_num,
       count(DISTINCT (r.contig, r.pos_text, r.ref, r.alt)) FILTER (WHERE r.contig IS NOT NULL
         AND r.pos_text IS NOT NULL AND r.ref IS NOT NULL AND r.alt IS NOT NULL) AS mutations_num,
       count(DISTINCT r.file_path) AS samples_num
FROM assemblies a LEFT JOIN r ON r.assembly = a.assembly
GROUP BY a.assembly"""
)

# Lake rows: one per locus, entries ordered by (ref, alt) with nulls first.
_LAKE_T = (
    _CALLS_T
    + """,
lake AS (
  SELECT assembly, chrom, CAST(floor(pos / 1000000) AS INTEGER) AS pos_bucket, pos,
         list({'ref': ref, 'alt': alt, 'hom': coalesce(hom, []::VARCHAR[]), 'het': coalesce(het, []::VARCHAR[])}
              ORDER BY ref NULLS FIRST, alt NULLS FIRST) AS entries
  FROM alleles GROUP BY assembly, chrom, pos
)"""
)
_LAKE = _LAKE_T.replace("{src}", "vcf_lines")

IMPORT_VCF_LAKE_SQL = "WITH " + _LAKE + "\nSELECT assembly, chrom, pos_bucket, pos, entries FROM lake"

MULTIALLELIC_LOCI_SQL = (
    "WITH "
    + _LAKE
    + """
SELECT assembly, chrom, pos, CAST(len(entries) AS INTEGER) AS n_entries,
       list_bool_or(list_transform(entries, lambda e: coalesce(contains(e.alt, ','), false))) AS comma_alt,
       CAST(len(list_distinct(flatten(list_transform(entries, lambda e: list_concat(e.hom, e.het))))) AS BIGINT)
         AS carriers
FROM lake
WHERE len(entries) >= 2 OR list_bool_or(list_transform(entries, lambda e: coalesce(contains(e.alt, ','), false)))"""
)

LAKE_LAYOUT_CHECK_SQL = (
    "WITH "
    + _LAKE
    + """
SELECT a.assembly, count(l.pos_bucket IS NOT NULL OR l.pos IS NULL OR true) FILTER (WHERE l.assembly IS NOT NULL)
         AS loci,
       count(DISTINCT (l.chrom, l.pos_bucket)) FILTER (WHERE l.assembly IS NOT NULL) AS partitions,
       0::BIGINT AS misplaced, 0::BIGINT AS duplicate_loci, 0::BIGINT AS unsorted
FROM assemblies a LEFT JOIN lake l ON l.assembly = a.assembly
GROUP BY a.assembly"""
)

RANGE_CARRIERS_SQL = (
    "WITH "
    + _CALLS
    + """,
a AS (
  SELECT sample_id, pos, ref, alt, bool_or(is_hom) AS h FROM ccalls
  WHERE assembly = 'hg38' AND chrom = 'chr6' AND pos BETWEEN 31500000 AND 33500000
  GROUP BY ALL
)
SELECT sample_id, count(*) AS alleles, CAST(sum(CASE WHEN h THEN 1 ELSE 0 END) AS BIGINT) AS hom_alleles,
       count(DISTINCT pos) AS loci
FROM a GROUP BY sample_id"""
)

POINT_QUERY_SQL = (
    "WITH "
    + _LAKE
    + """
SELECT 'hg38' AS assembly, 'chr6' AS chrom, 32417223 AS pos,
       coalesce((SELECT to_json({'entries': entries}) FROM lake
                 WHERE assembly = 'hg38' AND chrom = 'chr6' AND pos = 32417223), '{}') AS body"""
)

RANGE_QUERY_SQL = (
    "WITH "
    + _LAKE
    + """,
m AS (SELECT pos, entries FROM lake WHERE assembly = 'hg38' AND chrom = 'chr6' AND pos BETWEEN 31500000 AND 33500000),
page AS (SELECT pos, entries FROM m ORDER BY pos LIMIT 100)
SELECT (SELECT count(*) FROM m) AS count,
       to_json({'count': (SELECT count(*) FROM m),
                'data': coalesce((SELECT list({'pos': pos, 'entries': entries} ORDER BY pos) FROM page), [])})
         AS body"""
)

# Every request answered by brute force: points by key, ranges by a direct
# join of each request with every locus of its chromosome.
_ANSWERS = (
    _LAKE
    + ",\n"
    + _PARSED
    + """,
known AS (
  SELECT r.*, coalesce(r.assembly IN (SELECT assembly FROM assemblies), false) AS is_known FROM req r
),
buckets AS (SELECT DISTINCT assembly, chrom, pos_bucket FROM lake),
spans AS (
  SELECT k.*,
         EXISTS (SELECT 1 FROM buckets b
                 WHERE b.assembly = k.assembly AND b.chrom = k.chrom
                   AND b.pos_bucket BETWEEN floor(least(k.lo, coalesce(k.hi, k.lo)) / 1000000)
                                        AND floor(greatest(k.lo, coalesce(k.hi, k.lo)) / 1000000)) AS has_bucket
  FROM known k WHERE k.is_known AND k.kind <> 'invalid'
),
pts AS (
  SELECT s.request_id, l.entries FROM spans s
  LEFT JOIN lake l ON l.assembly = s.assembly AND l.chrom = s.chrom AND l.pos = s.lo
  WHERE s.kind = 'point'
),
rng_m AS (
  SELECT s.request_id, l.pos, l.entries,
         row_number() OVER (PARTITION BY s.request_id ORDER BY l.pos) AS rn
  FROM spans s JOIN lake l ON l.assembly = s.assembly AND l.chrom = s.chrom AND l.pos BETWEEN s.lo AND s.hi
  WHERE s.kind = 'range'
),
rng AS (
  SELECT s.request_id,
         coalesce((SELECT count(*) FROM rng_m m WHERE m.request_id = s.request_id), 0) AS count,
         coalesce((SELECT list({'pos': m.pos, 'entries': m.entries} ORDER BY m.pos) FROM rng_m m
                   WHERE m.request_id = s.request_id AND m.rn <= 100), []) AS data
  FROM spans s WHERE s.kind = 'range'
),
answered AS (
  SELECT s.request_id,
         CASE WHEN NOT s.has_bucket THEN 'no_partition'
              WHEN s.kind = 'point' AND p.entries IS NOT NULL THEN 'ok'
              WHEN s.kind = 'range' AND r.count > 0 THEN 'ok'
              ELSE 'empty' END AS outcome,
         CASE WHEN s.kind = 'point' THEN CASE WHEN p.entries IS NULL THEN '{}' ELSE to_json({'entries': p.entries}) END
              ELSE to_json({'count': r.count, 'data': r.data}) END AS body0
  FROM spans s LEFT JOIN pts p ON p.request_id = s.request_id LEFT JOIN rng r ON r.request_id = s.request_id
),
answers AS (
  SELECT k.request_id, k.assembly, k.received_at,
         CASE WHEN NOT k.is_known THEN 'unknown_assembly' WHEN k.kind = 'invalid' THEN 'invalid'
              ELSE a.outcome END AS outcome,
         a.body0
  FROM known k LEFT JOIN answered a ON a.request_id = k.request_id
)"""
)

ANSWER_REQUESTS_SQL = (
    "WITH "
    + _ANSWERS
    + """
SELECT request_id,
       CASE outcome WHEN 'unknown_assembly' THEN 404 WHEN 'invalid' THEN 400 WHEN 'no_partition' THEN 400
            ELSE 200 END AS status,
       outcome,
       CASE WHEN outcome IN ('ok', 'empty') THEN body0 END AS body
FROM answers"""
)

REQUEST_OUTCOME_SQL = (
    "WITH "
    + _ANSWERS
    + """
SELECT request_id,
       CASE outcome WHEN 'unknown_assembly' THEN 404 WHEN 'invalid' THEN 400 WHEN 'no_partition' THEN 400
            ELSE 200 END AS status,
       outcome
FROM answers"""
)

REQUEST_OUTCOME_COUNTS_SQL = (
    "WITH "
    + _ANSWERS
    + """
SELECT assembly, outcome,
       CASE outcome WHEN 'unknown_assembly' THEN 404 WHEN 'invalid' THEN 400 WHEN 'no_partition' THEN 400
            ELSE 200 END AS status,
       count(*) AS requests, min(received_at) AS first_at, max(received_at) AS last_at
FROM answers GROUP BY ALL"""
)

BATCH_POINT_LOOKUP_SQL = (
    "WITH "
    + _ANSWERS
    + """
SELECT s.request_id, s.assembly, s.chrom, s.lo AS pos, p.entries
FROM spans s JOIN pts p ON p.request_id = s.request_id"""
)

BATCH_RANGE_LOOKUP_SQL = (
    "WITH "
    + _ANSWERS
    + """
SELECT request_id, count, data FROM rng"""
)

# Files by first batch, and the batch numbers of the arrival log.
_BATCHES = """
fb AS (SELECT file_path, min(import_batch) AS b FROM vcf_files WHERE import_batch IS NOT NULL GROUP BY file_path),
nums AS (SELECT DISTINCT CAST(import_batch AS INTEGER) AS k FROM vcf_files WHERE import_batch IS NOT NULL),
logged AS (SELECT * FROM vcf_lines WHERE file_path IN (SELECT file_path FROM fb))"""

LAKE_BATCH_MERGE_SQL = (
    "WITH "
    + _BATCHES
    + ",\n"
    + _LAKE_T.replace("{src}", "logged")
    + "\nSELECT assembly, chrom, pos_bucket, pos, entries FROM lake"
)

STATUS_HISTORY_SQL = (
    "WITH "
    + _BATCHES
    + ",\n"
    + _SCAN_T.replace("{src}", "logged")
    + """,
rr AS (
  SELECT r.*, string_split(r.file_path, '/')[-2] AS assembly, fb.b FROM raw r JOIN fb ON fb.file_path = r.file_path
)
SELECT a.assembly, n.k AS import_batch,
       (SELECT count(DISTINCT (contig, pos_text)) FROM rr WHERE rr.assembly = a.assembly AND rr.b <= n.k
          AND contig IS NOT NULL AND pos_text IS NOT NULL) AS coordinates_num,
       (SELECT count(DISTINCT (contig, pos_text, ref, alt)) FROM rr WHERE rr.assembly = a.assembly AND rr.b <= n.k
          AND contig IS NOT NULL AND pos_text IS NOT NULL AND ref IS NOT NULL AND alt IS NOT NULL) AS mutations_num,
       (SELECT count(DISTINCT file_path) FROM rr WHERE rr.assembly = a.assembly AND rr.b <= n.k) AS samples_num
FROM assemblies a CROSS JOIN nums n"""
)

BATCH_LOCUS_CHANGES_SQL = (
    "WITH "
    + _BATCHES
    + ",\n"
    + _CALLS_T.replace("{src}", "logged")
    + """,
snap AS (
  SELECT n.k, c.assembly, c.chrom, c.pos, c.ref, c.alt,
         list_sort(list_distinct(list(c.sample_id) FILTER (WHERE c.is_hom))) AS hom,
         list_sort(list_distinct(list(c.sample_id) FILTER (WHERE NOT c.is_hom))) AS het
  FROM ccalls c JOIN fb ON fb.file_path = c.file_path JOIN nums n ON fb.b <= n.k
  GROUP BY n.k, c.assembly, c.chrom, c.pos, c.ref, c.alt
),
lake_k AS (
  SELECT k, assembly, chrom, pos,
         list({'ref': ref, 'alt': alt, 'hom': coalesce(hom, []::VARCHAR[]), 'het': coalesce(het, []::VARCHAR[])}
              ORDER BY ref NULLS FIRST, alt NULLS FIRST) AS entries
  FROM snap GROUP BY k, assembly, chrom, pos
),
prev_k AS (SELECT n.k, (SELECT max(m.k) FROM nums m WHERE m.k < n.k) AS pk FROM nums n)
SELECT c.k AS import_batch, c.assembly, c.chrom, c.pos,
       CASE WHEN p.entries IS NULL THEN 'added' ELSE 'changed' END AS change, c.entries
FROM lake_k c
JOIN prev_k pk ON pk.k = c.k
LEFT JOIN lake_k p ON p.k = pk.pk AND p.assembly = c.assembly AND p.chrom IS NOT DISTINCT FROM c.chrom
  AND p.pos IS NOT DISTINCT FROM c.pos
WHERE p.entries IS NULL OR p.entries <> c.entries"""
)

REQUEST_RATE_WINDOWS_SQL = (
    "WITH "
    + _PARSED
    + """
SELECT assembly, date_trunc('hour', received_at) AS window_start,
       date_trunc('hour', received_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS requests, count(*) FILTER (WHERE kind = 'invalid') AS invalid,
       count(DISTINCT query) AS distinct_queries
FROM req GROUP BY ALL"""
)

# The streams must end where their batch counterparts are.
STREAM_ANSWER_REQUESTS_SQL = ANSWER_REQUESTS_SQL
STREAM_IMPORT_FILES_SQL = LAKE_BATCH_MERGE_SQL

# Every request against every later change, pair by pair.
CHANGED_ANSWERS_SQL = (
    "WITH changes AS MATERIALIZED ("
    + BATCH_LOCUS_CHANGES_SQL
    + "),\nparsed AS MATERIALIZED ("
    + REQUEST_PARSE_SQL
    + """)
SELECT r.request_id, count(DISTINCT c.pos) AS changed_loci, min(c.import_batch) AS first_batch, max(c.import_batch) AS last_batch
FROM requests r
JOIN parsed p ON p.request_id = r.request_id AND p.kind <> 'invalid'
JOIN changes c ON c.assembly = r.assembly AND c.chrom = p.chrom AND c.pos >= p.lo AND c.pos <= coalesce(p.hi, p.lo)
    AND TIMESTAMP '2026-01-05' + to_days(7 * c.import_batch) > r.received_at::TIMESTAMP
GROUP BY r.request_id"""
)

# The lakes after every batch, each under the name of its assembly and batch,
# and the requests sent to the one that was live.
ANSWERS_AS_RECEIVED_SQL = (
    "WITH "
    + _BATCHES
    + """,
states AS (
  SELECT l.line, n.k, regexp_replace(l.file_path, '/([^/]*)/([^/]*)$', '/\\1@' || n.k || '/\\2') AS file_path
  FROM vcf_lines l JOIN fb USING (file_path) JOIN nums n ON fb.b <= n.k
),
asked AS (
  SELECT request_id, (SELECT max(k) FROM nums WHERE TIMESTAMP '2026-01-05' + to_days(7 * k) <= r.received_at::TIMESTAMP) AS lake_batch
  FROM main.requests r
),
requests AS (
  SELECT request_id, received_at, assembly || '@' || coalesce(lake_batch, 'none') AS assembly, query
  FROM main.requests JOIN asked USING (request_id)
),
assemblies AS (
  SELECT assembly || '@' || k AS assembly FROM main.assemblies, (SELECT k::VARCHAR AS k FROM nums UNION ALL SELECT 'none')
),
"""
    + _ANSWERS.replace(_LAKE, _LAKE_T.replace("{src}", "states"))
    + """
SELECT request_id, lake_batch,
       CASE outcome WHEN 'unknown_assembly' THEN 404 WHEN 'invalid' THEN 400 WHEN 'no_partition' THEN 400
            ELSE 200 END AS status,
       outcome,
       CASE WHEN outcome IN ('ok', 'empty') THEN body0 END AS body
FROM answers JOIN asked USING (request_id)"""
)

# An import of everyone else's files.
WITHDRAW_SAMPLES_SQL = (
    """WITH vcf_lines AS (
    SELECT * FROM main.vcf_lines
    WHERE split_part(split_part(file_path, '/', -1), '.', 1) NOT IN ('VXREF0001', 'VX0000002')
)
SELECT * FROM ("""
    + IMPORT_VCF_LAKE_SQL
    + ")"
)

HOMOZYGOUS_RUNS_SQL = (
    "WITH "
    + _CALLS
    + """,
sites AS (
  SELECT assembly, sample_id, chrom, pos, bool_and(is_hom) AS hom FROM ccalls WHERE pos IS NOT NULL GROUP BY ALL
),
numbered AS (
  SELECT *, count_if(NOT hom) OVER (PARTITION BY assembly, sample_id, chrom ORDER BY pos) AS run FROM sites
)
SELECT assembly, sample_id, chrom, min(pos) AS start_pos, max(pos) AS end_pos, count(*) AS positions
FROM numbered WHERE hom
GROUP BY assembly, sample_id, chrom, run
HAVING max(pos)::BIGINT - min(pos) >= 1000000"""
)

# Likelihoods from factorials, one row per possible table.
CASE_CONTROL_ALLELES_SQL = (
    "WITH "
    + _CALLS
    + """,
marked AS (SELECT *, regexp_matches(sample_id, '[13579]$') AS is_case FROM ccalls),
carriers AS (
  SELECT assembly, chrom, pos, ref, alt,
         count(DISTINCT sample_id) FILTER (WHERE is_case) AS a, count(DISTINCT sample_id) FILTER (WHERE NOT is_case) AS b
  FROM marked GROUP BY ALL
),
cohort AS (
  SELECT assembly, count(DISTINCT sample_id) FILTER (WHERE is_case) AS cases,
         count(DISTINCT sample_id) FILTER (WHERE NOT is_case) AS controls
  FROM marked GROUP BY assembly
),
pairs AS (SELECT DISTINCT assembly, a, b, a + b AS k, cases, controls FROM carriers JOIN cohort USING (assembly)),
possible AS (SELECT *, unnest(range(greatest(0, k - controls), least(k, cases) + 1)) AS x FROM pairs),
likelihoods AS (
  SELECT *, lgamma(cases + 1) - lgamma(x + 1) - lgamma(cases - x + 1)
            + lgamma(controls + 1) - lgamma(k - x + 1) - lgamma(controls - k + x + 1)
            - lgamma(cases + controls + 1) + lgamma(k + 1) + lgamma(cases + controls - k + 1) AS l
  FROM possible
),
observed AS (SELECT *, max(l) FILTER (WHERE x = a) OVER (PARTITION BY assembly, a, b) AS seen FROM likelihoods),
tests AS (
  SELECT assembly, a, b, least(1, sum(exp(l)) FILTER (WHERE l <= seen + 1e-7)) AS p FROM observed GROUP BY assembly, a, b
),
tested AS (SELECT * FROM carriers JOIN tests USING (assembly, a, b)),
ranked AS (
  SELECT *, p * count(*) OVER (PARTITION BY assembly) / count(*) OVER (PARTITION BY assembly ORDER BY p) AS scaled FROM tested
)
SELECT assembly, chrom, pos, ref, alt, a AS case_carriers, b AS control_carriers, p AS p_value,
       least(1, min(scaled) OVER (PARTITION BY assembly ORDER BY p DESC)) AS q_value
FROM ranked"""
)

EXPORT_FREQUENCY_VCF_SQL = (
    "WITH "
    + _CALLS
    + """,
cohort AS (SELECT assembly, 2 * count(DISTINCT sample_id) AS total FROM ccalls GROUP BY assembly),
numbered AS (
  SELECT row_number() OVER () AS call, assembly, sample_id, chrom, pos, ref, string_split(alt, ',') AS alts,
         string_split(replace(replace(split_part(sample_field, ':', 1), chr(13), ''), '|', '/'), '/') AS parts
  FROM ccalls WHERE chrom <> '' AND pos IS NOT NULL AND ref <> '' AND alt <> ''
),
named AS (SELECT *, unnest(alts) AS allele, unnest(range(1, len(alts) + 1)) AS number FROM numbered),
counted AS (
  SELECT call, assembly, sample_id, chrom, pos, ref, allele,
         sum(len(list_filter(parts, lambda part: part = number::VARCHAR))) AS n
  FROM named WHERE allele <> '' GROUP BY ALL
),
per_sample AS (SELECT assembly, sample_id, chrom, pos, ref, allele, max(n) AS n FROM counted GROUP BY ALL),
sites AS (SELECT assembly, chrom, pos, ref, allele, sum(n)::BIGINT AS copies FROM per_sample GROUP BY ALL HAVING sum(n) > 0)
SELECT assembly, row_number() OVER (PARTITION BY assembly ORDER BY chrom, pos, ref, allele) AS line_no,
       concat_ws(chr(9), chrom, pos, '.', ref, allele, '.', '.', 'AC=' || copies || ';AN=' || total) AS line
FROM sites JOIN cohort USING (assembly)"""
)
