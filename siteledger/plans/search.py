"""Searches used to find and tune a company's sites: by name, address and predicate.

Each search is a filter that Spark runs inside the scan stage; LIKE patterns
on plain columns are simplified to prefix/substring tests, and the top-k
reports use ``orderBy().limit(k)``, which Spark plans as a distributed
top-k (``TakeOrderedAndProject``) rather than a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteledger.functions.codes import generator_status, handler_size, handler_type
from siteledger.functions.text import contains_ci, exclude_patterns, like_all, like_any
from siteledger.plans.accounts import current_filings
from siteledger.sources.tables import FILING_KEY, Tables


def search_address(filings: DataFrame, state: str, variants: list[str]) -> DataFrame:
    """Current filings in a state whose street matches any spelling (LIKE, any case)."""
    return (current_filings(filings)
            .filter((F.col("location_state") == state) & like_any("location_street1", variants, True))
            .select("handler_id", "seq_number", "handler_name", "location_street_no", "location_street1",
                    "location_city", "fed_waste_generator"))


def search_filings(filings: DataFrame, patterns: list[str]) -> DataFrame:
    """Name search over every filing, by state, city, handler type and size."""
    return (filings.filter(like_any("handler_name", patterns, True))
            .withColumn("handler_type", handler_type()).withColumn("size", handler_size())
            .groupBy("location_state", "location_city", "handler_type", "size")
            .agg(F.count(F.lit(1)).alias("filings"), F.countDistinct("handler_id").alias("sites")))


def top_handler_names(filings: DataFrame, term: str, k: int = 20) -> DataFrame:
    """The k most frequent current names holding a term (any case), ranked."""
    grouped = (current_filings(filings).filter(contains_ci("handler_name", term))
               .groupBy("handler_name").agg(F.count(F.lit(1)).alias("filings")))
    order = [F.desc("filings"), F.asc_nulls_last("handler_name")]
    top = grouped.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def sample_matches(filings: DataFrame, predicate, n: int = 10) -> DataFrame:
    """The n matching filings smallest by (handler_id, seq_number): a deterministic sample."""
    return (filings.filter(predicate)
            .select("handler_id", "seq_number", "handler_name", "contact_email_address")
            .orderBy("handler_id", "seq_number").limit(n))


def cross_program_search(filings: DataFrame, air_facilities: DataFrame, patterns: list[str]) -> DataFrame:
    """Name hits in the waste registry and the air program, tagged with their source."""
    waste = (current_filings(filings).filter(like_any("handler_name", patterns, True))
             .select(F.lit("waste").alias("source"), F.col("handler_id").alias("source_id"),
                     F.col("handler_name").alias("name"), F.col("location_city").alias("city"),
                     F.col("location_state").alias("state")))
    air = (air_facilities.filter(like_any("facility_name", patterns, True))
           .select(F.lit("air").alias("source"), F.col("pgm_sys_id").alias("source_id"),
                   F.col("facility_name").alias("name"), "city", "state"))
    return waste.unionByName(air)


def name_search(filings: DataFrame, air_facilities: DataFrame, water_facilities: DataFrame,
                patterns: list[str]) -> DataFrame:
    """Name hits of :func:`cross_program_search` and those among water-permit sites."""
    water = (water_facilities.filter(like_any("facility_name", patterns, True))
             .select(F.lit("water").alias("source"), F.col("npdes_id").alias("source_id"),
                     F.col("facility_name").alias("name"), "city", F.col("state_code").alias("state")))
    return cross_program_search(filings, air_facilities, patterns).unionByName(water)


def search_all_terms(filings: DataFrame, searches: dict[str, list[str]], deny: list[str]) -> DataFrame:
    """Current filings whose name holds every term of a search, in any order and any case.

    A row is found once per search that fits.  Contacts whose e-mail address
    matches a ``deny`` pattern are left out; filings without an address stay.
    All searches are answered in one scan.
    """
    hits = F.array(*[F.when(like_all("handler_name", [f"%{term}%" for term in terms], True), F.lit(name))
                     for name, terms in searches.items()])
    return (current_filings(filings).filter(exclude_patterns("contact_email_address", deny))
            .withColumn("search", F.explode(F.array_compact(hits)))
            .select("search", *FILING_KEY, "handler_name", "location_city", "location_state", "location_zip",
                    "contact_email_address", generator_status("fed_waste_generator").alias("generator_status")))


# -- jobs over a data set folder -------------------------------------------------

def search_address_job(spark: SparkSession, root: str) -> DataFrame:
    return search_address(Tables(spark, root).handler_filings, "TX", ["%MILL LN%", "%MILL LANE%", "%INDUSTRIAL%"])


def search_filings_job(spark: SparkSession, root: str) -> DataFrame:
    return search_filings(Tables(spark, root).handler_filings, ["%freight%", "%rail%"])


def top_handler_names_job(spark: SparkSession, root: str) -> DataFrame:
    return top_handler_names(Tables(spark, root).handler_filings, "freight", 20)


def sample_matches_job(spark: SparkSession, root: str) -> DataFrame:
    pred = F.coalesce(F.col("handler_name").ilike("%RAIL%"), F.lit(False)) & (F.col("current_record") == "Y")
    return sample_matches(Tables(spark, root).handler_filings, pred, 10)


def cross_program_search_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cross_program_search(t.handler_filings, t.air_facilities, ["%quillon%", "%osterby%"])


def name_search_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return name_search(t.handler_filings, t.air_facilities, t.water_facilities, ["%quillon%", "%osterby%"])


def search_all_terms_job(spark: SparkSession, root: str) -> DataFrame:
    return search_all_terms(Tables(spark, root).handler_filings,
                            {"freight": ["tarnwell", "freight"], "chemical": ["quillon", "chemical"]},
                            ["%@d%", "%@f%", "%@p%"])


# -- SQL statements of the same results, for cross-checking on another engine ----

SEARCH_ADDRESS_SQL = """
SELECT handler_id, seq_number, handler_name, location_street_no, location_street1, location_city, fed_waste_generator
FROM handler_filings WHERE current_record = 'Y' AND location_state = 'TX'
  AND (location_street1 ILIKE '%MILL LN%' OR location_street1 ILIKE '%MILL LANE%' OR location_street1 ILIKE '%INDUSTRIAL%')
"""

SEARCH_FILINGS_SQL = """
SELECT location_state, location_city,
       CASE WHEN fed_waste_generator IN ('1', '2', '3') THEN 'Generator' WHEN transporter = 'Y' THEN 'Transporter'
            WHEN tsd_activity = 'Y' THEN 'TSD Facility' ELSE 'Other' END AS handler_type,
       CASE WHEN lqhuw = 'Y' THEN 'Large Quantity Generator'
            WHEN fed_waste_generator IN ('1', '2', '3') THEN 'Small Quantity Generator' ELSE 'Non-Generator' END AS size,
       count(*) AS filings, count(DISTINCT handler_id) AS sites
FROM handler_filings WHERE handler_name ILIKE '%freight%' OR handler_name ILIKE '%rail%'
GROUP BY ALL
"""

TOP_HANDLER_NAMES_SQL = """
WITH g AS (SELECT handler_name, count(*) AS filings FROM handler_filings
           WHERE current_record = 'Y' AND contains(lower(handler_name), 'freight') GROUP BY ALL)
SELECT handler_name, filings, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY filings DESC, handler_name ASC NULLS LAST) AS rank FROM g)
WHERE rank <= 20
"""

SAMPLE_MATCHES_SQL = """
SELECT handler_id, seq_number, handler_name, contact_email_address FROM handler_filings
WHERE handler_name ILIKE '%RAIL%' AND current_record = 'Y' ORDER BY handler_id, seq_number LIMIT 10
"""

CROSS_PROGRAM_SEARCH_SQL = """
SELECT 'waste' AS source, handler_id AS source_id, handler_name AS name, location_city AS city, location_state AS state
FROM handler_filings WHERE current_record = 'Y' AND (handler_name ILIKE '%quillon%' OR handler_name ILIKE '%osterby%')
UNION ALL
SELECT 'air', pgm_sys_id, facility_name, city, state FROM air_facilities
WHERE facility_name ILIKE '%quillon%' OR facility_name ILIKE '%osterby%'
"""

NAME_SEARCH_SQL = CROSS_PROGRAM_SEARCH_SQL + """
UNION ALL
SELECT 'water', npdes_id, facility_name, city, state_code FROM water_facilities
WHERE facility_name ILIKE '%quillon%' OR facility_name ILIKE '%osterby%'
"""

SEARCH_ALL_TERMS_SQL = """
WITH q(search, a, b) AS (VALUES ('freight', 'tarnwell', 'freight'), ('chemical', 'quillon', 'chemical'))
SELECT q.search, handler_id, activity_location, source_type, seq_number, handler_name, location_city, location_state,
       location_zip, contact_email_address,
       CASE fed_waste_generator WHEN '1' THEN 'LQG' WHEN '2' THEN 'SQG' WHEN '3' THEN 'VSQG'
            WHEN 'N' THEN 'Not a Generator' ELSE 'Other' END AS generator_status
FROM handler_filings JOIN q ON contains(lower(handler_name), q.a) AND contains(lower(handler_name), q.b)
WHERE current_record = 'Y' AND NOT regexp_matches(lower(coalesce(contact_email_address, '')), '@[dfp]')
"""
