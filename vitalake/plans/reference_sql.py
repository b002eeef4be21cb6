"""Reference SQL (DuckDB dialect) for jobs over the raw feed tables.

Each statement says, independently of the Spark plan, what a job returns
when the feed tables are registered as views named ``patients``,
``encounters``, ``conditions`` and ``medications``.  The tests run both and
compare the rows.  Jobs whose result depends on a hash function, a random
sample, an estimate or the wall clock have no entry.

The fragments below only spell out rules shared by many statements
(latest version per key, strict date and time parsing, patient cleaning).
"""

from __future__ import annotations

from vitalake.sources.feeds import CONDITIONS, ENCOUNTERS, MEDICATIONS, PATIENTS

LINEAGE = ["source_file", "delivered_at"]


def _cols(feed) -> list[str]:
    return feed.columns + LINEAGE


def _q(c: str) -> str:
    return f'"{c}"'


def latest(table: str, columns: list[str], key: list[str], order: str | None = "delivered_at",
           where: str = "TRUE") -> str:
    """Rows of `table` with a non-null key, one per key: greatest `order`, ties on the other columns."""
    rest = [c for c in columns if c not in key and c != order]
    ranking = ([f"{_q(order)} DESC"] if order else []) + [f"{_q(c)} DESC NULLS LAST" for c in rest]
    nonnull = " AND ".join(f"{_q(k)} IS NOT NULL" for k in key)
    return (f"(SELECT {', '.join(map(_q, columns))} FROM (SELECT *, row_number() OVER (PARTITION BY "
            f"{', '.join(map(_q, key))} ORDER BY {', '.join(ranking)}) AS rn__ FROM {table} "
            f"WHERE {nonnull} AND ({where})) WHERE rn__ = 1)")


def date_of(x: str) -> str:
    """SQL date of a valid ``YYYY-MM-DD`` text, else null."""
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)"


def time_of(x: str) -> str:
    """SQL timestamp of a valid ``YYYY-MM-DDTHH:MM:SSZ`` text, else null."""
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z') "
            f"THEN try_strptime({x}, '%Y-%m-%dT%H:%M:%SZ') END)")


def ssn_ok(x: str) -> str:
    """SQL test for a well-formed SSN (one final line feed allowed)."""
    return f"regexp_full_match({x}, '[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}\\n?')"


def strip(x: str) -> str:
    """SQL removal of surrounding spaces only."""
    return f"trim({x}, ' ')"


PATIENT_COLS = _cols(PATIENTS)
ENCOUNTER_COLS = _cols(ENCOUNTERS)
CONDITION_COLS = _cols(CONDITIONS)
MEDICATION_COLS = _cols(MEDICATIONS)
MED_RECORD_COLS = MEDICATIONS.columns

LATEST_PATIENTS = latest("patients", PATIENT_COLS, ["Id"])
LATEST_ENCOUNTERS = latest("encounters", ENCOUNTER_COLS, ["Id"])
LATEST_CONDITIONS = latest("conditions", CONDITION_COLS, ["PATIENT", "CODE", "START"])
MED_RECORDS = f"(SELECT DISTINCT {', '.join(map(_q, MED_RECORD_COLS))} FROM medications)"


def cleaned(src: str) -> str:
    """The patient cleaning rules applied to `src` (a relation of latest patient versions)."""
    out = []
    for c in PATIENT_COLS:
        if c in ("SSN", "DRIVERS", "PASSPORT"):
            continue
        if c in ("CITY", "GENDER"):
            out.append(f"{strip(f'upper({c})')} AS {c}")
        elif c == "MARITAL":
            out.append(f"coalesce({strip('upper(MARITAL)')}, 'UNKNOWN') AS MARITAL")
        elif c in ("BIRTHDATE", "DEATHDATE"):
            out.append(f"{date_of(c)} AS {c}")
        else:
            out.append(_q(c))
    return (f"(SELECT * FROM (SELECT {', '.join(out)} FROM {src}) "
            f"WHERE DEATHDATE IS NULL OR DEATHDATE >= BIRTHDATE)")


CLEAN = cleaned(LATEST_PATIENTS)


def _stack(rows: list[tuple[str, str, str]], source: str) -> str:
    return " UNION ALL ".join(f"SELECT '{a}' AS \"check\", '{b}' AS \"column\", CAST({v} AS BIGINT) AS value FROM {source}"
                              for a, b, v in rows)


PROFILE_PATIENTS = (
    "WITH s AS (SELECT count(*) AS n, count(DISTINCT Id) AS d, count(*) FILTER (WHERE Id IS NULL) AS z, "
    + ", ".join(f"count(*) FILTER (WHERE {_q(c)} IS NULL) AS n_{c}" for c in PATIENT_COLS)
    + ", count(*) FILTER (WHERE CITY LIKE ' %' OR CITY LIKE '% ') AS padded"
    + f", count(*) FILTER (WHERE {date_of('DEATHDATE')} < {date_of('BIRTHDATE')}) AS dbb"
    + ", count(*) FILTER (WHERE Id IS NOT NULL AND length(Id) <> 36) AS badlen"
    + ", count(*) FILTER (WHERE Id IS NULL AND BIRTHDATE IS NULL AND GENDER IS NULL) AS ghost"
    + f", count(*) FILTER (WHERE SSN IS NOT NULL AND NOT {ssn_ok('SSN')}) AS ssn"
    + f", count(*) FILTER (WHERE BIRTHDATE IS NOT NULL AND {date_of('BIRTHDATE')} IS NULL) AS ub"
    + f", count(*) FILTER (WHERE DEATHDATE IS NOT NULL AND {date_of('DEATHDATE')} IS NULL) AS ud"
    + " FROM patients) "
    + _stack([("rows", "*", "n"), ("distinct_ids", "Id", "d"), ("surplus_rows", "Id", "n - d"),
              ("null_ids", "Id", "z"), ("repeated_id_rows", "Id", "n - d - z")]
             + [("nulls", c, f"n_{c}") for c in PATIENT_COLS]
             + [("padded", "CITY", "padded"), ("death_before_birth", "DEATHDATE", "dbb"), ("bad_length", "Id", "badlen"),
                ("ghost", "*", "ghost"), ("malformed", "SSN", "ssn"), ("unparsable", "BIRTHDATE", "ub"),
                ("unparsable", "DEATHDATE", "ud")], "s")
)

FEED_TABLES = {"patients": PATIENT_COLS, "encounters": ENCOUNTER_COLS, "conditions": CONDITION_COLS,
               "medications": MEDICATION_COLS}

NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS dataset, '{c}' AS \"column\", CAST(count(*) FILTER (WHERE {_q(c)} IS NULL) AS BIGINT) AS nulls, "
    f"CAST(count(*) AS BIGINT) AS rows FROM {t}" for t, cols in FEED_TABLES.items() for c in cols)

_DATE_COLS = [("patients", "BIRTHDATE", date_of), ("patients", "DEATHDATE", date_of),
              ("encounters", "START", time_of), ("encounters", "STOP", time_of),
              ("conditions", "START", date_of), ("conditions", "STOP", date_of),
              ("medications", "START", time_of), ("medications", "STOP", time_of)]
DATE_PARSE_FAILURES = " UNION ALL ".join(
    f"SELECT '{t}' AS dataset, '{c}' AS \"column\", CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, "
    f"CAST(count(*) FILTER (WHERE {f(c)} IS NOT NULL) AS BIGINT) AS valid, "
    f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND {f(c)} IS NULL) AS BIGINT) AS invalid FROM {t}"
    for t, c, f in _DATE_COLS)

_KEYS = {"patients": ["Id"], "encounters": ["Id"], "conditions": ["PATIENT", "CODE", "START"],
         "medications": MED_RECORD_COLS}


def _key_summary(t: str) -> str:
    key = _KEYS[t]
    nonnull = " AND ".join(f"{_q(k)} IS NOT NULL" for k in key)
    keylist = ", ".join(map(_q, key))
    return (f"SELECT '{t}' AS dataset, CAST(r AS BIGINT) AS rows, CAST(dk AS BIGINT) AS distinct_keys, "
            f"CAST(nk AS BIGINT) AS null_key_rows, CAST(r - dk - nk AS BIGINT) AS repeated_key_rows, "
            f"CAST(r - dr AS BIGINT) AS exact_repeat_rows FROM "
            f"(SELECT count(*) AS r, count(*) FILTER (WHERE NOT ({nonnull})) AS nk FROM {t}), "
            f"(SELECT count(*) AS dk FROM (SELECT DISTINCT {keylist} FROM {t} WHERE {nonnull})), "
            f"(SELECT count(*) AS dr FROM (SELECT DISTINCT * FROM {t}))")


KEY_DUPLICATE_SUMMARY = " UNION ALL ".join(_key_summary(t) for t in FEED_TABLES)

_MEASURES = [("patients", c) for c in PATIENTS.measures] + [("encounters", c) for c in ENCOUNTERS.measures] + [
    ("medications", c) for c in MEDICATIONS.measures]
_LONG_MEASURES = " UNION ALL ".join(
    f"SELECT '{t}' AS dataset, '{c}' AS \"column\", CAST({_q(c)} AS DOUBLE) AS v FROM {t}" for t, c in _MEASURES)
NUMERIC_SUMMARY = (
    f"WITH v AS ({_LONG_MEASURES}), r AS (SELECT *, row_number() OVER (PARTITION BY dataset, \"column\" ORDER BY v) AS rn, "
    "count(v) OVER (PARTITION BY dataset, \"column\") AS n FROM v WHERE v IS NOT NULL), "
    "q AS (SELECT dataset, \"column\", min(v) FILTER (WHERE rn * 100 >= 25 * n) AS p25, "
    "min(v) FILTER (WHERE rn * 100 >= 50 * n) AS p50, min(v) FILTER (WHERE rn * 100 >= 75 * n) AS p75 "
    "FROM r GROUP BY ALL), m AS (SELECT dataset, \"column\", CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, "
    "CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS stddev, min(v) AS min, max(v) AS max FROM v GROUP BY ALL) "
    "SELECT m.dataset, m.\"column\", count, mean, stddev, min, p25, p50, p75, max FROM m LEFT JOIN q "
    "ON m.dataset = q.dataset AND m.\"column\" = q.\"column\"")

def _text_summary(t: str, feed) -> str:
    kinds = [f.dataType.simpleString() for f in feed.schema.fields] + ["string", "timestamp"]
    cols = [c for c, kind in zip(feed.columns + LINEAGE, kinds) if kind == "string" and c not in feed.measures]
    rows = []
    for c in cols:
        lo = hi = "NULL::VARCHAR"
        if c in feed.identifiers:
            lmin = lmax = "NULL::INTEGER"
        else:
            lmin, lmax = f"CAST(min(length({_q(c)})) AS INTEGER)", f"CAST(max(length({_q(c)})) AS INTEGER)"
            if c in feed.date_columns:
                lo, hi = (f"strftime({agg}({date_of(_q(c))}), '%Y-%m-%d')" for agg in ("min", "max"))
            elif c in feed.time_columns:
                lo, hi = (f"strftime({agg}({time_of(_q(c))}), '%Y-%m-%dT%H:%M:%SZ')" for agg in ("min", "max"))
        rows.append(f"SELECT '{t}' AS dataset, '{c}' AS \"column\", CAST(count({_q(c)}) AS BIGINT) AS non_null, "
                    f"{lmin} AS min_length, {lmax} AS max_length, {lo} AS min_value, {hi} AS max_value FROM {t}")
    return " UNION ALL ".join(rows)


TEXT_DATE_SUMMARY = " UNION ALL ".join(_text_summary(t, f) for t, f in
                                       [("patients", PATIENTS), ("encounters", ENCOUNTERS), ("conditions", CONDITIONS),
                                        ("medications", MEDICATIONS)])

CATEGORY_VALUES = ("SELECT \"column\", value, CAST(count(*) AS BIGINT) AS rows FROM ("
                   "SELECT 'GENDER' AS \"column\", GENDER AS value FROM patients UNION ALL "
                   "SELECT 'MARITAL', MARITAL FROM patients) GROUP BY ALL")

PADDED_CITY_ROWS = "SELECT Id, CITY, source_file, delivered_at FROM patients WHERE CITY LIKE ' %' OR CITY LIKE '% '"
DEATH_BEFORE_BIRTH_ROWS = (f"SELECT Id, BIRTHDATE, DEATHDATE, source_file, delivered_at FROM patients "
                           f"WHERE {date_of('DEATHDATE')} < {date_of('BIRTHDATE')}")
BAD_ID_LENGTH_ROWS = ("SELECT Id, CAST(length(Id) AS INTEGER) AS id_length, source_file, delivered_at FROM patients "
                      "WHERE Id IS NOT NULL AND length(Id) <> 36")
GHOST_PATIENT_ROWS = ("SELECT FIRST, LAST, CITY, source_file, delivered_at FROM patients "
                      "WHERE Id IS NULL AND BIRTHDATE IS NULL AND GENDER IS NULL")
SSN_EXTRACT = f"SELECT Id, SSN, CASE WHEN {ssn_ok('SSN')} THEN substr(SSN, 1, 11) ELSE '' END AS ssn_extracted FROM patients WHERE SSN IS NOT NULL"
SSN_FORMAT_VIOLATIONS = f"SELECT Id, source_file, delivered_at FROM patients WHERE SSN IS NOT NULL AND NOT {ssn_ok('SSN')}"

LATEST_PATIENT_VERSIONS = f"SELECT * FROM {LATEST_PATIENTS}"
LATEST_ENCOUNTERS_SQL = f"SELECT * FROM {LATEST_ENCOUNTERS}"
LATEST_CONDITIONS_SQL = f"SELECT * FROM {LATEST_CONDITIONS}"
PATIENTS_AS_OF = "SELECT * FROM " + latest("patients", PATIENT_COLS, ["Id"],
                                           where="delivered_at <= TIMESTAMPTZ '2024-07-15 00:00:00+00'")
DISTINCT_MEDICATION_RECORDS = (f"SELECT {', '.join(map(_q, MED_RECORD_COLS))}, min(delivered_at) AS first_delivered_at, "
                               f"CAST(count(*) AS BIGINT) AS copies FROM medications GROUP BY ALL")
CLEAN_PATIENTS = f"SELECT * FROM {CLEAN}"
MASK_PATIENT_IDENTIFIERS = (
    "SELECT * REPLACE (CASE WHEN SSN IS NOT NULL THEN '***-**-' || right(SSN, 4) END AS SSN, "
    "CASE WHEN DRIVERS IS NOT NULL THEN '[REDACTED]' END AS DRIVERS, "
    "CASE WHEN PASSPORT IS NOT NULL THEN sha256('vitalake' || PASSPORT) END AS PASSPORT) FROM patients")
SAMPLE_PATIENTS_KEYED = "SELECT * FROM patients WHERE Id IS NOT NULL AND substr(md5(Id), 1, 8) < '1999999a'"

PATIENT_ACTIVITY_SUMMARY = (
    f"WITH e AS (SELECT PATIENT, count(*) AS c, sum(TOTAL_CLAIM_COST) AS s FROM {LATEST_ENCOUNTERS} GROUP BY ALL), "
    f"m AS (SELECT PATIENT, count(*) AS c, sum(TOTALCOST) AS s FROM {MED_RECORDS} GROUP BY ALL) "
    f"SELECT p.Id, CAST(coalesce(e.c, 0) AS BIGINT) AS encounter_count, coalesce(e.s, 0.0) AS encounter_cost, "
    f"CAST(coalesce(m.c, 0) AS BIGINT) AS medication_count, coalesce(m.s, 0.0) AS medication_cost "
    f"FROM {CLEAN} p LEFT JOIN e ON e.PATIENT = p.Id LEFT JOIN m ON m.PATIENT = p.Id")

GOLD_ENCOUNTER_REPORT = (
    f"SELECT CAST(CASE WHEN {time_of('e.START')} IS NOT NULL THEN substr(e.START, 1, 4) END AS INTEGER) AS year, "
    f"p.GENDER AS gender, p.CITY AS city, CAST(count(*) AS BIGINT) AS encounters, "
    f"CAST(count(DISTINCT e.PATIENT) AS BIGINT) AS patients, coalesce(sum(e.TOTAL_CLAIM_COST), 0.0) AS total_claim_cost "
    f"FROM {LATEST_ENCOUNTERS} e LEFT JOIN {CLEAN} p ON p.Id = e.PATIENT GROUP BY ALL")

DIM_DATE = (
    f"WITH span AS (SELECT min(CAST({time_of('START')} AS DATE)) AS lo, max(CAST({time_of('START')} AS DATE)) AS hi "
    "FROM encounters), d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span "
    "WHERE lo IS NOT NULL) SELECT CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS date_key, "
    "date, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter, "
    "CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day_of_month, "
    "CAST(isodow(date) AS INTEGER) AS day_of_week, isodow(date) >= 6 AS is_weekend FROM d UNION ALL "
    "SELECT -1, NULL, NULL, NULL, NULL, NULL, NULL, NULL")

ENCOUNTER_TIME_VIOLATIONS = (
    f"SELECT Id, START, STOP, reason FROM (SELECT *, CASE WHEN {time_of('START')} IS NULL THEN 'bad_start' "
    f"WHEN STOP IS NOT NULL AND {time_of('STOP')} IS NULL THEN 'bad_stop' "
    f"WHEN {time_of('STOP')} < {time_of('START')} THEN 'stop_before_start' END AS reason FROM {LATEST_ENCOUNTERS}) "
    "WHERE reason IS NOT NULL")
ORPHAN_ENCOUNTERS = (f"SELECT Id, PATIENT, source_file, delivered_at FROM {LATEST_ENCOUNTERS} e "
                     "WHERE PATIENT IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.Id = e.PATIENT)")
ORPHAN_MEDICATIONS = ("SELECT ENCOUNTER, PATIENT, CODE, START, source_file, delivered_at FROM medications m "
                      "WHERE ENCOUNTER IS NOT NULL AND NOT EXISTS (SELECT 1 FROM encounters e WHERE e.Id = m.ENCOUNTER)")
_RELS = [("encounters.PATIENT->patients.Id", "encounters", "PATIENT", "patients", "Id"),
         ("conditions.PATIENT->patients.Id", "conditions", "PATIENT", "patients", "Id"),
         ("conditions.ENCOUNTER->encounters.Id", "conditions", "ENCOUNTER", "encounters", "Id"),
         ("medications.PATIENT->patients.Id", "medications", "PATIENT", "patients", "Id"),
         ("medications.ENCOUNTER->encounters.Id", "medications", "ENCOUNTER", "encounters", "Id")]
REFERENTIAL_INTEGRITY = " UNION ALL ".join(
    f"SELECT '{n}' AS relationship, CAST(count(*) AS BIGINT) AS child_rows, "
    f"CAST(count(*) FILTER (WHERE p.k IS NULL) AS BIGINT) AS orphan_rows, "
    f"CAST(count(DISTINCT c.{r}) FILTER (WHERE p.k IS NULL) AS BIGINT) AS orphan_values "
    f"FROM {ct} c LEFT JOIN (SELECT DISTINCT {pc} AS k FROM {pt} WHERE {pc} IS NOT NULL) p ON p.k = c.{r} "
    f"WHERE c.{r} IS NOT NULL" for n, ct, r, pt, pc in _RELS)
ENCOUNTER_ARRIVAL_LAG = (
    f"SELECT source_file, delivered_at, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE dated) AS BIGINT) AS dated_rows, "
    f"CAST(count(*) FILTER (WHERE dated AND lag > 62 * 86400) AS BIGINT) AS late_rows, "
    f"CAST(trunc(max(lag) FILTER (WHERE dated) / 86400) AS BIGINT) AS max_lag_days FROM ("
    f"SELECT *, s IS NOT NULL AND s >= TIMESTAMP '2024-01-01 00:00:00' AS dated, "
    f"epoch(delivered_at) - epoch(s) AS lag FROM (SELECT *, {time_of('START')} AS s FROM encounters)) GROUP BY ALL")
DELIVERY_MANIFEST = " UNION ALL ".join(
    f"SELECT '{t}' AS dataset, source_file, delivered_at, CAST(sum(n) AS BIGINT) AS rows, "
    f"CAST(count(*) AS BIGINT) AS distinct_rows, CAST(sum(n) - count(*) AS BIGINT) AS repeat_rows FROM "
    f"(SELECT *, count(*) AS n FROM {t} GROUP BY ALL) GROUP BY source_file, delivered_at" for t in FEED_TABLES)

_RULES = [
    ("bad_birthdate", f"BIRTHDATE IS NOT NULL AND {date_of('BIRTHDATE')} IS NULL"),
    ("bad_deathdate", f"DEATHDATE IS NOT NULL AND {date_of('DEATHDATE')} IS NULL"),
    ("bad_id_length", "Id IS NOT NULL AND length(Id) <> 36"),
    ("death_before_birth", f"{date_of('DEATHDATE')} < {date_of('BIRTHDATE')}"),
    ("ghost", "Id IS NULL AND BIRTHDATE IS NULL AND GENDER IS NULL"),
    ("malformed_ssn", f"SSN IS NOT NULL AND NOT {ssn_ok('SSN')}"),
    ("null_id", "Id IS NULL"),
    ("padded_city", "CITY LIKE ' %' OR CITY LIKE '% '"),
]
PATIENT_RULE_VIOLATIONS = (
    "SELECT Id, source_file, delivered_at, reasons FROM (SELECT *, list_filter(["
    + ", ".join(f"CASE WHEN coalesce({cond}, FALSE) THEN '{name}' END" for name, cond in _RULES)
    + "], lambda x: x IS NOT NULL) AS reasons FROM patients) WHERE len(reasons) > 0")

MEDICATION_COST_BY_CODE = (
    f"SELECT CODE AS code, CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT PATIENT) AS BIGINT) AS patients, "
    f"CAST(sum(DISPENSES) AS BIGINT) AS dispenses, coalesce(sum(TOTALCOST), 0.0) AS total_cost, "
    f"coalesce(sum(PAYER_COVERAGE), 0.0) AS payer_coverage FROM {MED_RECORDS} GROUP BY CODE")
TOP_MEDICATIONS_BY_COST = (
    f"SELECT CAST(row_number() OVER (ORDER BY total_cost DESC, code) AS INTEGER) AS rank, code, total_cost, records "
    f"FROM (SELECT CODE AS code, coalesce(sum(TOTALCOST), 0.0) AS total_cost, CAST(count(*) AS BIGINT) AS records "
    f"FROM {MED_RECORDS} GROUP BY CODE) ORDER BY total_cost DESC, code LIMIT 10")


def _class(x: str = "ENCOUNTERCLASS") -> str:
    return strip(f"lower({x})")


ENCOUNTERS_BY_MONTH_CLASS = (
    f"SELECT CAST(date_trunc('month', CAST({time_of('START')} AS DATE)) AS DATE) AS month, {_class()} AS encounter_class, "
    f"CAST(count(*) AS BIGINT) AS encounters, CAST(count(DISTINCT PATIENT) AS BIGINT) AS patients, "
    f"coalesce(sum(TOTAL_CLAIM_COST), 0.0) AS total_claim_cost FROM {LATEST_ENCOUNTERS} GROUP BY ALL")
PAYER_COVERAGE_SUMMARY = (
    "SELECT payer, encounters, total_claim_cost, payer_coverage, CASE WHEN total_claim_cost <> 0 THEN "
    "payer_coverage / total_claim_cost END AS coverage_ratio FROM (SELECT PAYER AS payer, CAST(count(*) AS BIGINT) AS encounters, "
    "coalesce(sum(TOTAL_CLAIM_COST) FILTER (WHERE TOTAL_CLAIM_COST IS NOT NULL AND PAYER_COVERAGE IS NOT NULL), 0.0) AS total_claim_cost, "
    "coalesce(sum(PAYER_COVERAGE) FILTER (WHERE TOTAL_CLAIM_COST IS NOT NULL AND PAYER_COVERAGE IS NOT NULL), 0.0) AS payer_coverage "
    f"FROM {LATEST_ENCOUNTERS} GROUP BY PAYER)")
ORGANIZATION_ACTIVITY = (
    f"SELECT ORGANIZATION AS organization, CAST(count(*) AS BIGINT) AS encounters, CAST(count(DISTINCT PATIENT) AS BIGINT) AS patients, "
    f"min({time_of('START')}) AS first_start, max({time_of('START')}) AS last_start, "
    f"coalesce(sum(TOTAL_CLAIM_COST), 0.0) AS total_claim_cost FROM {LATEST_ENCOUNTERS} GROUP BY ORGANIZATION")
ENCOUNTER_COST_PER_PATIENT_YEAR = (
    f"SELECT PATIENT, CAST(CASE WHEN {time_of('START')} IS NOT NULL THEN substr(START, 1, 4) END AS INTEGER) AS year, "
    f"CAST(count(*) AS BIGINT) AS encounters, coalesce(sum(TOTAL_CLAIM_COST), 0.0) AS total_claim_cost, "
    f"coalesce(sum(TOTAL_CLAIM_COST - PAYER_COVERAGE), 0.0) AS out_of_pocket FROM {LATEST_ENCOUNTERS} GROUP BY ALL")
INPATIENT_LENGTH_OF_STAY = (
    f"SELECT ORGANIZATION AS organization, CAST(count(*) AS BIGINT) AS stays, avg(los) AS mean_los_days, max(los) AS max_los_days "
    f"FROM (SELECT *, (epoch(e) - epoch(s)) / 86400 AS los FROM (SELECT *, {time_of('START')} AS s, {time_of('STOP')} AS e "
    f"FROM {LATEST_ENCOUNTERS} WHERE {_class()} = 'inpatient') WHERE s IS NOT NULL AND e IS NOT NULL AND e >= s) GROUP BY ALL")
READMISSIONS_30D = (
    f"WITH i AS (SELECT Id, PATIENT, {time_of('START')} AS s, {time_of('STOP')} AS e FROM {LATEST_ENCOUNTERS} "
    f"WHERE {_class()} = 'inpatient'), n AS (SELECT a.Id, a.PATIENT, a.e, (SELECT min(b.s) FROM i b "
    f"WHERE b.PATIENT = a.PATIENT AND b.s > a.e) AS nxt FROM i a WHERE a.s IS NOT NULL AND a.e IS NOT NULL) "
    f"SELECT Id, PATIENT, e AS STOP, CAST(trunc((epoch(nxt) - epoch(e)) / 86400) AS BIGINT) AS days_to_readmission, "
    f"coalesce(epoch(nxt) - epoch(e) <= 2592000, FALSE) AS readmitted FROM n")
ACTIVE_CONDITIONS_ON_DATE = (
    f"SELECT CODE AS code, CAST(count(*) AS BIGINT) AS conditions, CAST(count(DISTINCT PATIENT) AS BIGINT) AS patients "
    f"FROM {LATEST_CONDITIONS} WHERE {date_of('START')} <= DATE '2024-06-30' AND "
    f"({date_of('STOP')} IS NULL OR {date_of('STOP')} > DATE '2024-06-30') GROUP BY CODE")
CONDITION_PREVALENCE = (
    f"WITH c AS (SELECT * FROM {LATEST_CONDITIONS}) SELECT CODE AS code, CAST(count(DISTINCT PATIENT) AS BIGINT) AS patients, "
    f"count(DISTINCT PATIENT) / (SELECT count(DISTINCT PATIENT) FROM c) AS prevalence FROM c GROUP BY CODE")
COMORBIDITY_PAIRS = (
    f"WITH h AS (SELECT DISTINCT PATIENT, CODE FROM {LATEST_CONDITIONS}) SELECT a.CODE AS code_a, b.CODE AS code_b, "
    f"CAST(count(*) AS BIGINT) AS patients FROM h a JOIN h b ON a.PATIENT = b.PATIENT AND a.CODE < b.CODE GROUP BY ALL")
_AGE = ("(year(r) - year(BIRTHDATE) - CASE WHEN month(r) * 100 + day(r) < month(BIRTHDATE) * 100 + day(BIRTHDATE) "
        "THEN 1 ELSE 0 END)")
PATIENT_AGE_DISTRIBUTION = (
    f"SELECT GENDER AS gender, CASE WHEN {_AGE} <= 17 THEN '0-17' WHEN {_AGE} <= 34 THEN '18-34' WHEN {_AGE} <= 49 THEN '35-49' "
    f"WHEN {_AGE} <= 64 THEN '50-64' WHEN {_AGE} <= 79 THEN '65-79' WHEN {_AGE} >= 80 THEN '80+' END AS age_band, "
    f"CAST(count(*) AS BIGINT) AS patients, CAST(count(DEATHDATE) AS BIGINT) AS deceased "
    f"FROM (SELECT *, coalesce(DEATHDATE, DATE '2024-12-31') AS r FROM {CLEAN}) GROUP BY ALL")
MORTALITY_BY_YEAR = (
    f"SELECT CAST(year(DEATHDATE) AS INTEGER) AS death_year, GENDER AS gender, CAST(count(*) AS BIGINT) AS deaths, "
    f"avg((DEATHDATE - BIRTHDATE) / 365.25) AS mean_age_years FROM {CLEAN} WHERE DEATHDATE IS NOT NULL GROUP BY ALL")

READMISSION_RATE_BY_ORGANIZATION = (
    f"SELECT e.ORGANIZATION AS organization, CAST(count(*) AS BIGINT) AS index_stays, "
    f"CAST(count(*) FILTER (WHERE r.readmitted) AS BIGINT) AS readmitted_stays, "
    f"count(*) FILTER (WHERE r.readmitted) / count(*) AS readmission_rate "
    f"FROM ({READMISSIONS_30D}) r JOIN {LATEST_ENCOUNTERS} e ON e.Id = r.Id GROUP BY e.ORGANIZATION")
CONDITION_DURATION_BY_CODE = (
    f"SELECT CODE AS code, CAST(count(*) FILTER (WHERE STOP IS NULL) AS BIGINT) AS active, "
    f"CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS resolved, avg(d) FILTER (WHERE ok) AS mean_days, "
    f"CAST(max(d) FILTER (WHERE ok) AS BIGINT) AS max_days FROM (SELECT *, {date_of('START')} IS NOT NULL AND "
    f"{date_of('STOP')} IS NOT NULL AND {date_of('STOP')} >= {date_of('START')} AS ok, "
    f"{date_of('STOP')} - {date_of('START')} AS d FROM {LATEST_CONDITIONS}) GROUP BY CODE")
ENCOUNTER_CLASS_VARIANTS = (
    f"SELECT ENCOUNTERCLASS AS raw_class, {_class('ENCOUNTERCLASS')} AS encounter_class, CAST(count(*) AS BIGINT) AS rows "
    f"FROM encounters GROUP BY ENCOUNTERCLASS")

_DAY = {"encounter": lambda c: f"CAST({time_of(c)} AS DATE)", "condition": date_of, "medication": lambda c: f"CAST({time_of(c)} AS DATE)"}


def _research(kind: str, source: str, visit: str, reason: str, cost: str) -> str:
    return (f"SELECT PATIENT, {visit} AS visit, '{kind}' AS kind, {_DAY[kind]('START')} AS r, {_DAY[kind]('STOP')} AS stop, CODE AS code, "
            f"CAST({reason} AS BIGINT) AS reason_code, CAST({cost} AS DOUBLE) AS cost FROM {source} WHERE {_DAY[kind]('START')} IS NOT NULL")


# With the delivered identifiers, where the job gives their pseudonyms.
IDENTIFIED_EVENT_HISTORY = (
    f"WITH e AS ({_research('encounter', LATEST_ENCOUNTERS, 'Id', 'REASONCODE', 'TOTAL_CLAIM_COST')} UNION ALL "
    f"{_research('condition', LATEST_CONDITIONS, 'ENCOUNTER', 'NULL', 'NULL')} UNION ALL "
    f"{_research('medication', MED_RECORDS, 'ENCOUNTER', 'REASONCODE', 'TOTALCOST')}) "
    "SELECT PATIENT AS subject, visit, kind, r - min(r) OVER (PARTITION BY PATIENT) AS day, stop - r AS duration, code, reason_code, cost, "
    f"CASE WHEN BIRTHDATE <= r THEN least({_AGE}, 90) END AS age, GENDER AS gender FROM e JOIN {CLEAN} p ON PATIENT = p.Id")

_TRACKED = ["ADDRESS", "CITY", "STATE", "COUNTY", "ZIP", "MARITAL", "DEATHDATE"]
_VERSIONS = latest("patients", PATIENT_COLS, ["Id", "delivered_at"], order=None)
PATIENT_SCD2_HISTORY = (
    f"WITH v AS (SELECT Id, {', '.join(_TRACKED)}, delivered_at, "
    + ", ".join(f"lag({c}) OVER w AS p_{c}" for c in _TRACKED)
    + ", row_number() OVER w AS n FROM " + _VERSIONS + " WINDOW w AS (PARTITION BY Id ORDER BY delivered_at)), "
    f"s AS (SELECT Id, {', '.join(_TRACKED)}, delivered_at AS valid_from FROM v WHERE n = 1 OR NOT ("
    + " AND ".join(f"{c} IS NOT DISTINCT FROM p_{c}" for c in _TRACKED)
    + ")) SELECT *, lead(valid_from) OVER (PARTITION BY Id ORDER BY valid_from) AS valid_to, "
    "lead(valid_from) OVER (PARTITION BY Id ORDER BY valid_from) IS NULL AS is_current FROM s")
PATIENT_CHANGE_LOG = (
    f"WITH v AS (SELECT Id, {', '.join(_TRACKED)}, delivered_at, "
    + ", ".join(f"lag({c}) OVER w AS p_{c}" for c in _TRACKED)
    + ", row_number() OVER w AS n FROM " + _VERSIONS + " WINDOW w AS (PARTITION BY Id ORDER BY delivered_at)) "
    + " UNION ALL ".join(f"SELECT Id, '{c}' AS \"column\", p_{c} AS old_value, {c} AS new_value, delivered_at AS changed_at "
                         f"FROM v WHERE n > 1 AND {c} IS DISTINCT FROM p_{c}" for c in _TRACKED))

CLEANING_AUDIT = (
    f"WITH a AS (SELECT count(*) AS n0, count(Id) AS n1, count(DISTINCT Id) AS n2, (SELECT count(*) FROM {CLEAN}) AS n6 "
    "FROM patients) SELECT * FROM (VALUES (1, 'drop_null_id'), (2, 'keep_latest'), (3, 'drop_identifiers'), "
    "(4, 'standardize_text'), (5, 'parse_dates'), (6, 'date_order_filter')) s(step_no, step), LATERAL (SELECT "
    "CAST(CASE step_no WHEN 1 THEN n0 WHEN 2 THEN n1 ELSE n2 END AS BIGINT) AS rows_in, "
    "CAST(CASE step_no WHEN 1 THEN n1 WHEN 6 THEN n6 ELSE n2 END AS BIGINT) AS rows_out FROM a)")

_INITIAL_P = "source_file = 'patients_2024-01.csv'"
UPSERT_PATIENT_DELIVERIES = (
    f"WITH t AS (SELECT * FROM {cleaned(latest('patients', PATIENT_COLS, ['Id'], where=_INITIAL_P))}), "
    f"s AS (SELECT * FROM {cleaned(latest('patients', PATIENT_COLS, ['Id'], where='NOT (' + _INITIAL_P + ')'))}) "
    "SELECT * FROM t WHERE Id NOT IN (SELECT Id FROM s) UNION ALL SELECT * FROM s")
_INITIAL_C = "source_file = 'conditions_2024-01.csv'"
_CK = ["PATIENT", "CODE", "START"]
UPSERT_CONDITIONS = (
    f"WITH t AS (SELECT * FROM {latest('conditions', CONDITION_COLS, _CK, where=_INITIAL_C)}), "
    f"s AS (SELECT * FROM {latest('conditions', CONDITION_COLS, _CK, where='NOT (' + _INITIAL_C + ')')}) "
    "SELECT * FROM t WHERE (PATIENT, CODE, START) NOT IN (SELECT (PATIENT, CODE, START) FROM s) UNION ALL SELECT * FROM s")

# Incremental curation keeps, per Id, the row that survived cleaning in the
# last delivery where it survived; loaded_at is that delivery's arrival.
_PER_DELIVERY = latest("patients", PATIENT_COLS, ["Id", "source_file", "delivered_at"], order=None)
CURATE_SILVER_INCREMENTAL = (
    f"SELECT * EXCLUDE (rn__) FROM (SELECT *, delivered_at AS loaded_at, row_number() OVER (PARTITION BY Id ORDER BY "
    f"delivered_at DESC, source_file DESC) AS rn__ FROM {cleaned(_PER_DELIVERY)}) WHERE rn__ = 1")
CURATE_SILVER_ENCOUNTERS_INCREMENTAL = (
    "SELECT * EXCLUDE (rn__) FROM (SELECT *, delivered_at AS loaded_at, row_number() OVER (PARTITION BY Id ORDER BY "
    "delivered_at DESC, source_file DESC) AS rn__ FROM "
    + latest("encounters", ENCOUNTER_COLS, ["Id", "source_file", "delivered_at"], order=None) + ") WHERE rn__ = 1")
CURATE_SILVER_CONDITIONS_INCREMENTAL = (
    "SELECT * EXCLUDE (rn__) FROM (SELECT *, delivered_at AS loaded_at, row_number() OVER (PARTITION BY PATIENT, CODE, START "
    "ORDER BY delivered_at DESC, source_file DESC) AS rn__ FROM "
    + latest("conditions", CONDITION_COLS, _CK + ["source_file", "delivered_at"], order=None) + ") WHERE rn__ = 1")

READ_FEED_CSV = "SELECT * EXCLUDE (delivered_at) FROM patients"
READ_FEED_PARQUET = "SELECT * EXCLUDE (delivered_at) REPLACE (replace(source_file, '.csv', '.parquet') AS source_file) FROM medications"
INGEST_BRONZE = " UNION ALL ".join(
    f"SELECT '{t}' AS dataset, 'ok' AS status, CAST(count(*) AS BIGINT) AS rows_written FROM {t}" for t in FEED_TABLES)
BRONZE_DELIVERIES = " UNION ALL ".join(
    f"SELECT '{t}' AS dataset, source_file, delivered_at, CAST(count(*) AS BIGINT) AS rows FROM {t} GROUP BY ALL"
    for t in FEED_TABLES)
CURATE_SILVER_ENTITIES = (
    f"SELECT 'patients' AS dataset, 'ok' AS status, CAST((SELECT count(*) FROM {CLEAN}) AS BIGINT) AS rows_in_silver "
    f"UNION ALL SELECT 'encounters', 'ok', CAST((SELECT count(DISTINCT Id) FROM encounters) AS BIGINT) "
    f"UNION ALL SELECT 'conditions', 'ok', CAST((SELECT count(*) FROM (SELECT DISTINCT PATIENT, CODE, START FROM conditions "
    f"WHERE PATIENT IS NOT NULL AND CODE IS NOT NULL AND START IS NOT NULL)) AS BIGINT) "
    f"UNION ALL SELECT 'medications', 'ok', CAST((SELECT count(*) FROM medications) AS BIGINT)")
BUILD_GOLD_STAR = (
    f"SELECT 'dim_patient' AS table_name, CAST((SELECT count(*) FROM {CLEAN}) + 1 AS BIGINT) AS rows UNION ALL "
    f"SELECT 'dim_date', CAST((SELECT count(*) FROM ({DIM_DATE})) AS BIGINT) UNION ALL "
    f"SELECT 'fact_encounters', CAST((SELECT count(DISTINCT Id) FROM encounters) AS BIGINT) UNION ALL "
    f"SELECT 'fact_medications', CAST((SELECT count(*) FROM {MED_RECORDS}) AS BIGINT)")
STREAM_DAILY_ENCOUNTER_COUNTS = (
    f"WITH b AS (SELECT source_file, delivered_at, max({time_of('START')}) AS top FROM encounters GROUP BY ALL), "
    "w AS (SELECT source_file, delivered_at, max(top) OVER (ORDER BY delivered_at, source_file ROWS BETWEEN UNBOUNDED "
    "PRECEDING AND 1 PRECEDING) - INTERVAL 35 DAY AS wm FROM b), "
    f"r AS (SELECT CAST({time_of('e.START')} AS DATE) AS day, w.wm FROM encounters e JOIN w USING (source_file, delivered_at)) "
    "SELECT day, CAST(count(*) FILTER (WHERE NOT coalesce(CAST(day + 1 AS TIMESTAMP) <= wm, FALSE)) AS BIGINT) AS rows, "
    "CAST(count(*) FILTER (WHERE coalesce(CAST(day + 1 AS TIMESTAMP) <= wm, FALSE)) AS BIGINT) AS late_rows "
    "FROM r WHERE day IS NOT NULL GROUP BY day")

# Ids that share an identifier, directly or through others; the smallest Id names the cluster.
PATIENT_IDENTITY_LINKS = (
    "WITH RECURSIVE h AS (" + " UNION ".join(f"SELECT Id, '{c}:' || {c} AS v FROM {LATEST_PATIENTS} WHERE {c} <> ''"
                                             for c in ("SSN", "DRIVERS", "PASSPORT"))
    + "), e AS (SELECT DISTINCT a.Id AS a, b.Id AS b FROM h a JOIN h b USING (v)), "
    "r AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM r JOIN e ON e.a = r.b) "
    "SELECT a AS Id, min(b) AS cluster_id, CAST(count(*) AS BIGINT) AS cluster_size FROM r GROUP BY a HAVING count(*) > 1")

MERGE_DUPLICATE_PATIENTS = (
    f"WITH m AS (SELECT coalesce(l.cluster_id, c.Id) AS person_id, c.*, a.* EXCLUDE (Id) FROM {CLEAN} c "
    f"JOIN ({PATIENT_ACTIVITY_SUMMARY}) a ON a.Id = c.Id LEFT JOIN ({PATIENT_IDENTITY_LINKS}) l ON l.Id = c.Id), "
    "cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY delivered_at DESC, Id DESC) AS k FROM m) WHERE k = 1), "
    "t AS (SELECT person_id, list_sort(list(Id)) AS ids, CAST(sum(encounter_count) AS BIGINT) AS ec, sum(encounter_cost) AS es, "
    "CAST(sum(medication_count) AS BIGINT) AS mc, sum(medication_cost) AS ms FROM m GROUP BY person_id) "
    "SELECT t.person_id, t.ids, cur.Id AS current_id, cur.BIRTHDATE AS birth_date, cur.DEATHDATE AS death_date, cur.GENDER AS gender, "
    "cur.MARITAL AS marital, cur.CITY AS city, cur.STATE AS state, ec AS encounter_count, es AS encounter_cost, mc AS medication_count, "
    "ms AS medication_cost FROM t JOIN cur USING (person_id)")

_KNOWN_BY_MONTH = latest(
    "(SELECT v.valuation_month, e.* FROM months v JOIN encounters e ON e.delivered_at < CAST(v.valuation_month + INTERVAL 1 MONTH AS TIMESTAMPTZ))",
    ["valuation_month", *ENCOUNTER_COLS], ["valuation_month", "Id"])
CLAIM_DEVELOPMENT_TRIANGLE = (
    "WITH months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(delivered_at)), date_trunc('month', max(delivered_at)), "
    "INTERVAL 1 MONTH)) AS DATE) AS valuation_month FROM encounters), "
    f"t AS (SELECT CAST(date_trunc('month', {time_of('START')}) AS DATE) AS service_month, valuation_month, CAST(count(*) AS BIGINT) AS encounters, "
    f"coalesce(sum(TOTAL_CLAIM_COST), 0.0) AS total_claim_cost FROM {_KNOWN_BY_MONTH} WHERE {time_of('START')} IS NOT NULL GROUP BY ALL) "
    "SELECT t.*, t.total_claim_cost / nullif(l.total_claim_cost, 0) AS share_of_latest FROM t LEFT JOIN t l "
    "ON l.service_month = t.service_month AND l.valuation_month = (SELECT max(valuation_month) FROM months)")

_SAFE_SUMS = ("CAST(count(*) AS BIGINT) AS patients, CAST(sum(encounter_count) AS BIGINT) AS encounters, sum(encounter_cost) AS encounter_cost, "
              "CAST(sum(medication_count) AS BIGINT) AS medications, sum(medication_cost) AS medication_cost")
PRIVACY_SAFE_ACTIVITY_REPORT = (
    f"WITH p AS (SELECT CAST(year(BIRTHDATE) // 10 * 10 AS INTEGER) AS birth_decade, GENDER AS gender, STATE AS state, a.* FROM {CLEAN} c "
    f"JOIN ({PATIENT_ACTIVITY_SUMMARY}) a ON a.Id = c.Id), "
    "three AS (SELECT *, count(*) OVER (PARTITION BY birth_decade, gender, state) AS n FROM p), "
    "two AS (SELECT * EXCLUDE (n), count(*) OVER (PARTITION BY birth_decade, gender) AS n FROM three WHERE n < 11) "
    f"SELECT 3 AS detail, birth_decade, gender, state, {_SAFE_SUMS} FROM three WHERE n >= 11 GROUP BY birth_decade, gender, state "
    f"UNION ALL SELECT 2, birth_decade, gender, NULL, {_SAFE_SUMS} FROM two WHERE n >= 11 GROUP BY birth_decade, gender "
    f"UNION ALL SELECT 1, NULL, NULL, NULL, {_SAFE_SUMS} FROM two WHERE n < 11 HAVING count(*) >= 11")

SILVER_CONDITIONS_AS_OF = "SELECT * FROM " + latest("conditions", CONDITION_COLS, ["PATIENT", "CODE", "START"],
                                                    where="delivered_at <= TIMESTAMPTZ '2024-07-15 00:00:00+00'")
QUARANTINE_PATIENTS = PATIENT_RULE_VIOLATIONS.replace("SELECT Id, source_file, delivered_at, reasons FROM", "SELECT * FROM", 1)

REFERENCE_SQL: dict[str, str] = {
    "patient_identity_links": PATIENT_IDENTITY_LINKS,
    "merge_duplicate_patients": MERGE_DUPLICATE_PATIENTS,
    "claim_development_triangle": CLAIM_DEVELOPMENT_TRIANGLE,
    "privacy_safe_activity_report": PRIVACY_SAFE_ACTIVITY_REPORT,
    "silver_conditions_as_of": SILVER_CONDITIONS_AS_OF,
    "quarantine_patients": QUARANTINE_PATIENTS,
    "profile_patients": PROFILE_PATIENTS,
    "null_counts": NULL_COUNTS,
    "date_parse_failures": DATE_PARSE_FAILURES,
    "key_duplicate_summary": KEY_DUPLICATE_SUMMARY,
    "numeric_summary": NUMERIC_SUMMARY,
    "category_values": CATEGORY_VALUES,
    "text_date_summary": TEXT_DATE_SUMMARY,
    "padded_city_rows": PADDED_CITY_ROWS,
    "death_before_birth_rows": DEATH_BEFORE_BIRTH_ROWS,
    "bad_id_length_rows": BAD_ID_LENGTH_ROWS,
    "ghost_patient_rows": GHOST_PATIENT_ROWS,
    "ssn_extract": SSN_EXTRACT,
    "ssn_format_violations": SSN_FORMAT_VIOLATIONS,
    "latest_patient_versions": LATEST_PATIENT_VERSIONS,
    "latest_encounters": LATEST_ENCOUNTERS_SQL,
    "latest_conditions": LATEST_CONDITIONS_SQL,
    "patients_as_of": PATIENTS_AS_OF,
    "distinct_medication_records": DISTINCT_MEDICATION_RECORDS,
    "clean_patients": CLEAN_PATIENTS,
    "mask_patient_identifiers": MASK_PATIENT_IDENTIFIERS,
    "sample_patients_keyed": SAMPLE_PATIENTS_KEYED,
    "patient_activity_summary": PATIENT_ACTIVITY_SUMMARY,
    "gold_encounter_report": GOLD_ENCOUNTER_REPORT,
    "dim_date": DIM_DATE,
    "encounter_time_violations": ENCOUNTER_TIME_VIOLATIONS,
    "orphan_encounters": ORPHAN_ENCOUNTERS,
    "orphan_medications": ORPHAN_MEDICATIONS,
    "referential_integrity": REFERENTIAL_INTEGRITY,
    "encounter_arrival_lag": ENCOUNTER_ARRIVAL_LAG,
    "delivery_manifest": DELIVERY_MANIFEST,
    "patient_rule_violations": PATIENT_RULE_VIOLATIONS,
    "medication_cost_by_code": MEDICATION_COST_BY_CODE,
    "top_medications_by_cost": TOP_MEDICATIONS_BY_COST,
    "encounters_by_month_class": ENCOUNTERS_BY_MONTH_CLASS,
    "payer_coverage_summary": PAYER_COVERAGE_SUMMARY,
    "organization_activity": ORGANIZATION_ACTIVITY,
    "encounter_cost_per_patient_year": ENCOUNTER_COST_PER_PATIENT_YEAR,
    "inpatient_length_of_stay": INPATIENT_LENGTH_OF_STAY,
    "readmissions_30d": READMISSIONS_30D,
    "readmission_rate_by_organization": READMISSION_RATE_BY_ORGANIZATION,
    "condition_duration_by_code": CONDITION_DURATION_BY_CODE,
    "encounter_class_variants": ENCOUNTER_CLASS_VARIANTS,
    "active_conditions_on_date": ACTIVE_CONDITIONS_ON_DATE,
    "condition_prevalence": CONDITION_PREVALENCE,
    "comorbidity_pairs": COMORBIDITY_PAIRS,
    "patient_age_distribution": PATIENT_AGE_DISTRIBUTION,
    "mortality_by_year": MORTALITY_BY_YEAR,
    "patient_scd2_history": PATIENT_SCD2_HISTORY,
    "patient_change_log": PATIENT_CHANGE_LOG,
    "cleaning_audit": CLEANING_AUDIT,
    "upsert_patient_deliveries": UPSERT_PATIENT_DELIVERIES,
    "upsert_conditions": UPSERT_CONDITIONS,
    "curate_silver_incremental": CURATE_SILVER_INCREMENTAL,
    "curate_silver_encounters_incremental": CURATE_SILVER_ENCOUNTERS_INCREMENTAL,
    "curate_silver_conditions_incremental": CURATE_SILVER_CONDITIONS_INCREMENTAL,
    "ingest_bronze": INGEST_BRONZE,
    "curate_silver_entities": CURATE_SILVER_ENTITIES,
    "build_gold_star": BUILD_GOLD_STAR,
    "stream_daily_encounter_counts": STREAM_DAILY_ENCOUNTER_COUNTS,
}
