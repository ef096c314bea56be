"""Waste-shipment analytics over the manifest table.

Manifests are the largest table and are skewed: one generator ships a large
share of all manifests and a few disposal sites receive most of them.  The
jobs therefore aggregate before they join (partial aggregation absorbs a hot
key on the map side), count distinct values through two-level aggregations
whose first shuffle key includes the counted column, and describe vendors
only after their counts are reduced to one row per vendor.  Exact repeats
of a manifest row are copies; jobs that need one row per manifest drop
duplicates on the tracking number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteledger.functions.codes import generator_status
from siteledger.functions.dates import parse_compact, quarter_label, snapshot_stamp, utc_date
from siteledger.functions.hazmat import parse_shipping_description, shipping_field
from siteledger.functions.numbers import amount_or_zero, pct, round_to, safe_ratio, to_decimal, to_double
from siteledger.functions.text import email_domain, like_any
from siteledger.operators.aggregates import exact_medians, null_safe_join
from siteledger.operators.rules import load_rules
from siteledger.plans.accounts import account_sites, current_filings
from siteledger.session import job_dir, materialize
from siteledger.sources.stored import replace_table
from siteledger.sources.tables import Tables


def unique_manifests(manifests: DataFrame, *cols: str) -> DataFrame:
    """One row per tracking number.

    Rows that share a tracking number are exact copies, so a plain
    ``distinct`` over the selected columns is a de-duplication by tracking
    number; it runs as a hash aggregation with map-side combining instead of
    the sort-based aggregation that keeping one arbitrary row per key needs.
    """
    return manifests.select("manifest_tracking_number",
                            *[c for c in cols if c != "manifest_tracking_number"]).distinct()


def account_site_units(sites: DataFrame) -> DataFrame:
    """(account, site) with the smallest business unit label among its filings."""
    return sites.groupBy("account_id", "handler_id").agg(F.min("business_unit").alias("business_unit"))


def account_manifests(manifests: DataFrame, sites: DataFrame, year: str = "2024") -> DataFrame:
    """One year's shipments of each account's sites, repeats kept, quantities as text."""
    m = manifests.filter(F.col("shipped_date").startswith(year)).select(
        "manifest_tracking_number", "shipped_date", "generator_id", "des_facility_id", "total_quantity_tons")
    units = account_site_units(sites).withColumnRenamed("handler_id", "generator_id")
    return (m.join(units, "generator_id")
            .select("account_id", "business_unit", "manifest_tracking_number", "shipped_date",
                    "generator_id", "des_facility_id", "total_quantity_tons"))


def shipment_summary(manifests: DataFrame) -> DataFrame:
    """Per generator: rows, distinct manifests, first/last ship date, tons, destinations."""
    return manifests.groupBy("generator_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.countDistinct("manifest_tracking_number").alias("distinct_manifests"),
        F.min(parse_compact("shipped_date")).alias("first_shipped"),
        F.max(parse_compact("shipped_date")).alias("last_shipped"),
        F.sum(amount_or_zero("total_quantity_tons")).alias("total_tons"),
        F.countDistinct("des_facility_id").alias("destinations"))


def shipment_lanes(manifests: DataFrame, patterns: list[str]) -> DataFrame:
    """Rows and kilograms per origin/destination name and state for matching names."""
    hit = F.coalesce(like_any("generator_name", patterns, True), F.lit(False)) | F.coalesce(
        like_any("des_facility_name", patterns, True), F.lit(False))
    return (manifests.filter(hit)
            .groupBy("generator_name", "generator_location_state", "des_facility_name", "des_fac_location_state")
            .agg(F.count(F.lit(1)).alias("shipments"), F.sum(amount_or_zero("total_quantity_kg", 18, 1)).alias("kg")))


def generator_stats(manifests: DataFrame, year: str = "2024") -> DataFrame:
    """Spread of manifests and tons across generators in one year.

    Tons are summed over distinct manifests per generator and rounded to a
    whole number; medians are exact and computed from value histograms.
    """
    per_gen = materialize(unique_manifests(manifests.filter(F.col("shipped_date").startswith(year)),
                                           "generator_id", "total_quantity_tons")
                          .groupBy("generator_id")
                          .agg(F.count(F.lit(1)).alias("manifests"),
                               F.round(F.sum(amount_or_zero("total_quantity_tons")), 0).cast("double").alias("tons")),
                          "generator_totals")
    totals = per_gen.agg(F.count(F.lit(1)).alias("generators"),
                         F.sum("manifests").alias("manifests_sum"),
                         F.avg("manifests").alias("manifests_mean"),
                         F.sum("tons").alias("tons_sum"),
                         F.avg("tons").alias("tons_mean"))
    medians = exact_medians(per_gen, {"manifests_median": "manifests", "tons_median": "tons"})
    # Two one-row results become one row: stack them and keep each column's value.
    stacked = totals.unionByName(medians, allowMissingColumns=True)
    cols = ["generators", "manifests_sum", "manifests_mean", "manifests_median", "tons_sum", "tons_mean",
            "tons_median"]
    return stacked.agg(*[F.max(c).alias(c) for c in cols]).select(
        F.coalesce("generators", F.lit(0).cast("bigint")).alias("generators"), *cols[1:])


def vendor_ranking(manifests: DataFrame, filings: DataFrame, sites: DataFrame) -> DataFrame:
    """Distinct manifests per account, vendor type and vendor, described by its current filings."""
    gens = sites.select("account_id", F.col("handler_id").alias("generator_id")).distinct()
    m = manifests.select("manifest_tracking_number", "generator_id", "des_facility_id", "transporter_ids")
    acct = m.join(gens, "generator_id")
    vendors = _vendor_rows(acct, "account_id")
    counts = (vendors.select("account_id", "v.vendor_type", "v.vendor_id", "manifest_tracking_number")
              .distinct()
              .groupBy("account_id", "vendor_type", "vendor_id").agg(F.count(F.lit(1)).alias("manifests")))
    desc = (current_filings(filings)
            .select(F.col("handler_id").alias("vendor_id"), F.col("handler_name").alias("vendor_name"),
                    email_domain("contact_email_address").alias("domain")).distinct())
    return (counts.join(desc, "vendor_id")
            .select("account_id", "vendor_type", "vendor_id", "vendor_name", "domain", "manifests"))


def _vendor_rows(acct: DataFrame, *keep: str) -> DataFrame:
    """One row per (manifest, vendor): each transporter in carrying order, then the disposal site."""
    return acct.select(
        *keep, "manifest_tracking_number",
        F.explode(F.concat(
            F.transform(F.coalesce("transporter_ids", F.array().cast("array<string>")),
                        lambda t: F.struct(F.lit("transport").alias("vendor_type"), t.alias("vendor_id"))),
            F.array(F.struct(F.lit("disposal").alias("vendor_type"), F.col("des_facility_id").alias("vendor_id")))
        )).alias("v"))


def account_vendor_trend(manifests: DataFrame, sites: DataFrame) -> DataFrame:
    """Distinct manifests per company, vendor and shipping quarter, with the vendor's share.

    Shows when a company moves its waste to other transporters or disposal
    sites.  The quarter comes from the shipped date (NULL when it is absent or
    not a date, kept as its own group).  ``share_pct`` is the vendor's
    manifests over the company's distinct manifests in that quarter, so a
    quarter's disposal shares add up to 100 and transport shares may exceed
    it when several carriers move one manifest.  Each manifest has exactly
    one disposal row, so the quarter's total is the sum of its disposal
    counts, taken with a window over the already aggregated vendor rows (one
    row per vendor) instead of a second scan.  The vendor counts are a
    two-level aggregation whose first shuffle key holds the tracking number,
    so a company that ships a large share of all manifests is spread over
    tasks.
    """
    gens = sites.select("account_id", F.col("handler_id").alias("generator_id")).distinct()
    m = manifests.select("manifest_tracking_number", "generator_id", "des_facility_id", "transporter_ids",
                         quarter_label(parse_compact("shipped_date")).alias("quarter"))
    acct = m.join(gens, "generator_id")
    vendors = _vendor_rows(acct, "account_id", "quarter")
    counts = (vendors.select("account_id", "quarter", "v.vendor_type", "v.vendor_id", "manifest_tracking_number")
              .distinct()
              .groupBy("account_id", "quarter", "vendor_type", "vendor_id")
              .agg(F.count(F.lit(1)).alias("manifests")))
    in_quarter = Window.partitionBy("account_id", "quarter")
    total = F.sum(F.when(F.col("vendor_type") == "disposal", F.col("manifests"))).over(in_quarter)
    return (counts.withColumn("quarter_manifests", total)
            .select("account_id", "quarter", "vendor_type", "vendor_id", "manifests",
                    pct("manifests", "quarter_manifests", 1).alias("share_pct")))


def waste_code_profile(manifests: DataFrame, lines: DataFrame, sites: DataFrame) -> DataFrame:
    """Per account and waste code: manifests, lines and generators whose lines carry the code.

    Codes come from each line's code list, trimmed and upper-cased; repeated
    line rows and a code listed twice on one line count once.  The account's
    manifests are picked first (a join on the generator), so only they meet
    the lines, in a shuffle keyed on the tracking number.  Counts are
    two-level aggregations whose first shuffle key holds the tracking number,
    so a company or code holding a large share of the rows is spread over
    tasks.  ``share_pct`` is the part of the account's manifests that carry
    the code.
    """
    gens = sites.select("account_id", F.col("handler_id").alias("generator_id")).distinct()
    acct = (manifests.select("manifest_tracking_number", "generator_id").join(gens, "generator_id")
            .select("account_id", "manifest_tracking_number", "generator_id").distinct())
    own = acct.join(lines.select("manifest_tracking_number", "line_number", "waste_codes"), "manifest_tracking_number")
    codes = (own.select("account_id", "manifest_tracking_number", "generator_id", "line_number",
                        F.explode("waste_codes").alias("_code"))
             .withColumn("waste_code", F.upper(F.trim("_code"))).drop("_code")
             .filter(F.col("waste_code").isNotNull() & (F.col("waste_code") != ""))
             .distinct())
    keys = ["account_id", "waste_code"]
    # One row per (account, code, manifest) first: a manifest has one
    # generator, so the second level counts manifests by rows and needs a
    # distinct count of generators only.
    per_manifest = codes.groupBy(*keys, "manifest_tracking_number", "generator_id").agg(
        F.count(F.lit(1)).alias("_lines"))
    counts = per_manifest.groupBy(*keys).agg(F.count(F.lit(1)).alias("manifests"), F.sum("_lines").alias("lines"),
                                            F.countDistinct("generator_id").alias("generators"))
    totals = acct.groupBy("account_id").agg(F.count(F.lit(1)).alias("_account_manifests"))
    return (counts.join(totals, "account_id")
            .select(*keys, "manifests", "lines", "generators",
                    pct("manifests", "_account_manifests", 1).alias("share_pct")))


def receipt_lag(manifests: DataFrame, late_days: int = 45) -> DataFrame:
    """Per disposal site: manifests, receipts and the days from shipping to receipt.

    One row per manifest is kept first.  ``received`` counts manifests with
    both dates readable; ``unreceived`` those lacking a readable received
    date; ``late`` those received more than ``late_days`` days after
    shipping (45 days is when a large generator must report a missing
    signed copy); ``before_shipped`` those whose receipt precedes shipping,
    a data error.  All measures are partial aggregates, so a disposal site
    that receives most manifests does not hold its rows in one task.
    """
    m = (unique_manifests(manifests, "des_facility_id", "shipped_date", "received_date")
         .withColumn("_received", parse_compact("received_date"))
         .withColumn("_lag", F.datediff("_received", parse_compact("shipped_date")).cast("bigint")))
    return (m.groupBy("des_facility_id")
            .agg(F.count(F.lit(1)).alias("manifests"),
                 F.count("_lag").alias("received"),
                 F.count_if(F.col("_received").isNull()).alias("unreceived"),
                 round_to(F.avg("_lag"), 1).alias("mean_lag_days"),
                 F.max("_lag").alias("max_lag_days"),
                 F.count_if(F.col("_lag") > late_days).alias("late"),
                 F.count_if(F.col("_lag") < 0).alias("before_shipped")))


def transporter_reach(manifests: DataFrame, filings: DataFrame) -> DataFrame:
    """Per transporter: manifests carried, generators and generator states served, first and last shipping day.

    Every transporter on a manifest's carrier list counts; one listed twice on
    a manifest counts once, and copies of a manifest row count once.  The
    (transporter, manifest) pairs are de-duplicated and added up per generator
    in slices, then the slices per generator, and only these rows are counted
    per transporter, so one that carries a large share of all manifests is
    spread over many tasks.  Both shuffles get wider with the table, so a
    task's part of it stays the same.  The name comes from the
    transporter's current filings (the smallest when there are several) and
    is attached after the counts are one row per transporter; transporters
    unknown to the registry keep a NULL name.
    """
    parts = 4 * manifests.rdd.getNumPartitions()
    pairs = (manifests.select(F.explode(F.array_distinct("transporter_ids")).alias("transporter_id"), "manifest_tracking_number",
                              "generator_id", "generator_location_state", "shipped_date")
             .filter(F.col("transporter_id").isNotNull())
             .withColumn("_slice", F.pmod(F.hash("manifest_tracking_number"), F.lit(16)))
             .repartition(parts, "transporter_id", "generator_id", "_slice")
             .distinct())
    slices = pairs.groupBy("transporter_id", "generator_id", "_slice", "generator_location_state").agg(
        F.count(F.lit(1)).alias("_manifests"),
        F.min(parse_compact("shipped_date")).alias("_first"),
        F.max(parse_compact("shipped_date")).alias("_last"))
    served = slices.repartition(parts, "transporter_id", "generator_id").groupBy("transporter_id", "generator_id").agg(
        F.sum("_manifests").alias("_manifests"), F.min("_first").alias("_first"), F.max("_last").alias("_last"),
        F.array_sort(F.collect_set("generator_location_state")).alias("_states"))
    counts = served.groupBy("transporter_id").agg(
        F.sum("_manifests").alias("manifests"),
        F.min("_first").alias("first_shipped"),
        F.max("_last").alias("last_shipped"),
        F.count("generator_id").alias("generators"),
        F.size(F.array_distinct(F.flatten(F.collect_set("_states")))).cast("bigint").alias("generator_states"))
    names = (current_filings(filings).groupBy("handler_id")
             .agg(F.min("handler_name").alias("transporter_name")))
    return (counts.join(names, counts["transporter_id"] == names["handler_id"], "left")
            .select("transporter_id", "transporter_name", "manifests", "generators", "generator_states",
                    "first_shipped", "last_shipped"))


def area_activity(manifests: DataFrame, since: str = "20240501") -> DataFrame:
    """Per generator state and city: manifest rows, distinct manifests and distinct generators since a day.

    ``since`` is a yyyyMMdd day compared as text with the shipped date, so
    rows without a shipped date drop out and no date is parsed.  Rows count
    every manifest row as loaded (copies included); ``manifests`` counts
    tracking numbers once.  All cities are reported at once; the distinct
    counts go through (area, value) pairs first, so the city of a generator
    that ships a large share of all manifests is spread over many tasks.
    """
    keys = ["generator_location_state", "generator_location_city"]
    recent = manifests.filter(F.col("shipped_date") >= F.lit(since))
    return recent.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"),
                                     F.countDistinct("manifest_tracking_number").alias("manifests"),
                                     F.countDistinct("generator_id").alias("generators"))


def status_shipping_profile(filings: DataFrame, manifests: DataFrame) -> DataFrame:
    """Per registered generator status: current sites, shipping sites, manifests and tons per shipping site.

    A site's status comes from its current filings (a site whose current
    filings disagree counts under each status).  Manifests are reduced to one
    row per manifest and then to one row per generator before they meet the
    site list, so a generator that ships a large share of all manifests is
    already one row when it is joined.  Sites that shipped nothing count as
    sites but not as shipping sites.
    """
    statuses = (current_filings(filings)
                .select("handler_id", generator_status("fed_waste_generator").alias("generator_status"))
                .distinct())
    per_gen = (unique_manifests(manifests, "generator_id", "total_quantity_tons")
               .groupBy("generator_id")
               .agg(F.count(F.lit(1)).alias("_manifests"),
                    F.sum(amount_or_zero("total_quantity_tons")).alias("_tons")))
    rows = statuses.join(per_gen, statuses["handler_id"] == per_gen["generator_id"], "left")
    out = rows.groupBy("generator_status").agg(
        F.count(F.lit(1)).alias("sites"),
        F.count("_manifests").alias("shipping_sites"),
        F.coalesce(F.sum("_manifests"), F.lit(0).cast("bigint")).alias("manifests"),
        F.coalesce(F.sum("_tons"), F.lit(0).cast("decimal(28,4)")).alias("tons"))
    return out.select("generator_status", "sites", "shipping_sites", "manifests", "tons",
                      safe_ratio("manifests", "shipping_sites", 1.0, 1).alias("manifests_per_shipping_site"),
                      safe_ratio("tons", "shipping_sites", 1.0, 2).alias("tons_per_shipping_site"))


def parse_shipping_descriptions(lines: DataFrame) -> DataFrame:
    """Parsed fields of every distinct printed shipping description."""
    d = lines.select("dot_printed_information").filter(F.col("dot_printed_information").isNotNull()).distinct()
    return d.select("dot_printed_information", *parse_shipping_description("dot_printed_information"))


def waste_line_profile(lines: DataFrame) -> DataFrame:
    """Distinct manifests and line rows per waste description, with parsed shipping fields.

    Descriptions are parsed after grouping, so the pattern runs once per
    group instead of once per line.
    """
    g = (lines.groupBy("dot_printed_information", "non_haz_waste_description")
         .agg(F.countDistinct("manifest_tracking_number").alias("manifests"), F.count(F.lit(1)).alias("lines")))
    def field(name: str):
        return F.coalesce(shipping_field("dot_printed_information", name), F.lit("")).alias(name)

    return g.select("dot_printed_information", "non_haz_waste_description", "manifests", "lines",
                    field("un_number"), field("hazard_class"), field("packing_group"))


def verify_generator_status(manifests: DataFrame, sites: DataFrame) -> DataFrame:
    """Each account filing's registered generator status beside its actual shipments.

    Manifests are first cut to the accounts' generators by a semi join (the
    site list is small, so adaptive execution broadcasts it and the cut runs
    inside the scan stage), then aggregated per generator, so the join to
    sites is one row per generator however skewed the shipping is.
    """
    gens = sites.select(F.col("handler_id").alias("generator_id"))
    manifests = manifests.join(gens, "generator_id", "left_semi")
    per_gen = (manifests.groupBy("generator_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.countDistinct("manifest_tracking_number").alias("distinct_manifests"),
        F.max(parse_compact("shipped_date")).alias("last_shipped"),
        F.sum(amount_or_zero("total_quantity_tons")).alias("tons")))
    s = sites.select("account_id", "handler_id", "seq_number", "generator_status")
    zero = F.lit(0).cast("bigint")
    return (s.join(per_gen, s["handler_id"] == per_gen["generator_id"], "left")
            .select("account_id", "handler_id", "seq_number", "generator_status",
                    F.coalesce("shipments", zero).alias("shipments"),
                    F.coalesce("distinct_manifests", zero).alias("distinct_manifests"),
                    "last_shipped",
                    F.coalesce("tons", F.lit(0).cast("decimal(28,4)")).alias("tons")))


def latest_shipments(manifests: DataFrame, sites: DataFrame, k: int = 10) -> DataFrame:
    """The k latest distinct shipments of each account (top-k per group).

    An account's k latest shipping days hold at least k shipments, so earlier
    ones are dropped in the scan, before repeated rows are.  There is one row
    per account and day to find these days, however much is shipped.
    """
    gens = sites.select("account_id", F.col("handler_id").alias("generator_id")).distinct()
    cols = ["manifest_tracking_number", "shipped_date", "generator_id", "des_facility_name", "total_quantity_tons"]
    own = manifests.select(*cols).join(gens, "generator_id").select("account_id", *cols)
    latest_first = Window.partitionBy("account_id").orderBy(F.desc_nulls_last("shipped_date"))
    # An account with fewer than k days keeps all rows, those without a day among them.
    since = (own.select("account_id", "shipped_date").distinct()
             .withColumn("_day", F.row_number().over(latest_first)).filter(F.col("_day") <= k)
             .groupBy("account_id")
             .agg(F.when(F.count("shipped_date") == k, F.min("shipped_date")).alias("_since")))
    m = (null_safe_join(own, F.broadcast(since), ["account_id"])
         .filter(F.col("_since").isNull() | (F.col("shipped_date") >= F.col("_since"))).drop("_since").distinct())
    w = Window.partitionBy("account_id").orderBy(F.desc_nulls_last("shipped_date"), F.asc("manifest_tracking_number"))
    return (m.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("account_id", "rank", "manifest_tracking_number", "shipped_date", "generator_id",
                    "des_facility_name", "total_quantity_tons"))


def destination_state_totals(manifests: DataFrame) -> DataFrame:
    """Per destination state: distinct manifests, tons, generators and destinations."""
    m = unique_manifests(manifests, "des_fac_location_state", "total_quantity_tons", "generator_id",
                         "des_facility_id")
    return m.groupBy("des_fac_location_state").agg(
        F.count(F.lit(1)).alias("manifests"), F.sum(amount_or_zero("total_quantity_tons")).alias("tons"),
        F.countDistinct("generator_id").alias("generators"), F.countDistinct("des_facility_id").alias("destinations"))


def late_manifest_audit(manifests: DataFrame, late_days: int = 90) -> DataFrame:
    """Per generator state and load month: manifests, late arrivals and the largest lag."""
    m = (unique_manifests(manifests, "shipped_date", "loaded_at", "generator_location_state")
         .withColumn("shipped", parse_compact("shipped_date"))
         .filter(F.col("shipped").isNotNull())
         .withColumn("lag_days", F.datediff(utc_date("loaded_at"), F.col("shipped")).cast("bigint"))
         .withColumn("load_month", F.trunc(utc_date("loaded_at"), "month")))
    return (m.groupBy("generator_location_state", "load_month")
            .agg(F.count(F.lit(1)).alias("manifests"), F.count_if(F.col("lag_days") > late_days).alias("late"),
                 F.max("lag_days").alias("max_lag_days")))


def approx_generators_per_destination(manifests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct generators per disposal site, with exact row counts."""
    return (manifests.groupBy("des_facility_id")
            .agg(F.approx_count_distinct("generator_id", rsd).cast("double").alias("generators_est"),
                 F.count(F.lit(1)).alias("shipments")))


def approx_shipment_weight_quantiles(manifests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of shipment weight per generator state."""
    kg = manifests.select("generator_location_state", to_double("total_quantity_kg").alias("kg")) \
        .filter(F.col("kg").isNotNull())
    q = F.percentile_approx("kg", [0.5, 0.9], accuracy)
    return (kg.groupBy("generator_location_state")
            .agg(q.alias("_q"), F.count(F.lit(1)).alias("shipments"))
            .select("generator_location_state", F.col("_q")[0].alias("p50_kg"), F.col("_q")[1].alias("p90_kg"),
                    "shipments"))


def weekly_snapshot_stamp(manifests: DataFrame) -> DataFrame:
    """Manifest loads per weekly snapshot (Monday of the UTC load date)."""
    return (manifests.withColumn("snapshot", snapshot_stamp(utc_date("loaded_at")))
            .groupBy("snapshot")
            .agg(F.count(F.lit(1)).alias("row_count"), F.min("loaded_at").alias("first_loaded"),
                 F.max("loaded_at").alias("last_loaded")))


def typed_manifests(manifests: DataFrame) -> DataFrame:
    """One typed row per manifest: parsed dates, decimal quantities, transporter count."""
    m = unique_manifests(manifests, "shipped_date", "received_date", "generator_id", "des_facility_id",
                         "total_quantity_kg", "total_quantity_tons", "total_quantity_haz_tons",
                         "total_quantity_non_haz_tons", "transporter_ids", "loaded_at")
    return m.select(
        "manifest_tracking_number",
        parse_compact("shipped_date").alias("shipped"), parse_compact("received_date").alias("received"),
        "generator_id", "des_facility_id",
        to_decimal("total_quantity_kg").alias("kg"), to_decimal("total_quantity_tons").alias("tons"),
        to_decimal("total_quantity_haz_tons").alias("haz_tons"),
        to_decimal("total_quantity_non_haz_tons").alias("non_haz_tons"),
        F.size(F.coalesce("transporter_ids", F.array().cast("array<string>"))).alias("transporter_count"),
        "loaded_at")


def typed_manifest_quality(manifests: DataFrame) -> DataFrame:
    """Per generator state: distinct manifests and how many lack usable dates or quantities.

    A value is unusable when the typed manifest table holds NULL for it:
    absent, blank, or text that does not parse (dates as yyyyMMdd, quantities
    as decimals).  ``unusable`` counts manifests that tonnage reports cannot
    place, lacking a shipped date or a tonnage, and ``unusable_pct`` its share.
    The state is NULL for manifests without one.
    """
    m = unique_manifests(manifests, "generator_location_state", "shipped_date", "received_date",
                         "total_quantity_kg", "total_quantity_tons")
    no_shipped = parse_compact("shipped_date").isNull()
    no_tons = to_decimal("total_quantity_tons").isNull()
    out = m.groupBy("generator_location_state").agg(
        F.count(F.lit(1)).alias("manifests"),
        F.count_if(no_shipped).alias("no_shipped_date"),
        F.count_if(parse_compact("received_date").isNull()).alias("no_received_date"),
        F.count_if(to_decimal("total_quantity_kg").isNull()).alias("no_kg"),
        F.count_if(no_tons).alias("no_tons"),
        F.count_if(no_shipped | no_tons).alias("unusable"))
    return out.withColumn("unusable_pct", pct("unusable", "manifests", 1))


# -- jobs over a data set folder -------------------------------------------------

def _sites(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return t, account_sites(t.handler_filings, load_rules(t.account_rules))


def account_manifests_job(spark: SparkSession, root: str) -> DataFrame:
    t, sites = _sites(spark, root)
    return account_manifests(t.manifests, sites)


def shipment_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return shipment_summary(Tables(spark, root).manifests)


def shipment_lanes_job(spark: SparkSession, root: str) -> DataFrame:
    return shipment_lanes(Tables(spark, root).manifests, ["%tarnwell%"])


def generator_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return generator_stats(Tables(spark, root).manifests)


def vendor_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    t, sites = _sites(spark, root)
    return vendor_ranking(t.manifests, t.handler_filings, sites)


def account_vendor_trend_job(spark: SparkSession, root: str) -> DataFrame:
    t, sites = _sites(spark, root)
    return account_vendor_trend(t.manifests, sites)


def parse_shipping_descriptions_job(spark: SparkSession, root: str) -> DataFrame:
    return parse_shipping_descriptions(Tables(spark, root).waste_lines)


def waste_line_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return waste_line_profile(Tables(spark, root).waste_lines)


def verify_generator_status_job(spark: SparkSession, root: str) -> DataFrame:
    t, sites = _sites(spark, root)
    return verify_generator_status(t.manifests, sites)


def latest_shipments_job(spark: SparkSession, root: str) -> DataFrame:
    t, sites = _sites(spark, root)
    return latest_shipments(t.manifests, sites)


def destination_state_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return destination_state_totals(Tables(spark, root).manifests)


def late_manifest_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return late_manifest_audit(Tables(spark, root).manifests)


def approx_generators_per_destination_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_generators_per_destination(Tables(spark, root).manifests)


def approx_shipment_weight_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_shipment_weight_quantiles(Tables(spark, root).manifests)


def weekly_snapshot_stamp_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_snapshot_stamp(Tables(spark, root).manifests)


def typed_manifests_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the typed manifest table and store it in the shared folder."""
    return replace_table(typed_manifests(Tables(spark, root).manifests), job_dir(spark, "typed_manifests"))


def typed_manifest_quality_job(spark: SparkSession, root: str) -> DataFrame:
    return typed_manifest_quality(Tables(spark, root).manifests)


def waste_code_profile_job(spark: SparkSession, root: str) -> DataFrame:
    t, sites = _sites(spark, root)
    return waste_code_profile(t.manifests, t.waste_lines, sites)


def receipt_lag_job(spark: SparkSession, root: str) -> DataFrame:
    return receipt_lag(Tables(spark, root).manifests)


def transporter_reach_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return transporter_reach(t.manifests, t.handler_filings)


def area_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return area_activity(Tables(spark, root).manifests)


def status_shipping_profile_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return status_shipping_profile(t.handler_filings, t.manifests)


# -- SQL statements of the same results, for cross-checking on another engine ----

def _account_sites_cte() -> str:
    from siteledger.plans.accounts import ACCOUNT_SITES_SQL
    return f"WITH s AS ({ACCOUNT_SITES_SQL})"


_TONS = "coalesce(TRY_CAST(trim(total_quantity_tons) AS DECIMAL(18,4)), 0)"
_SHIPPED = "CASE WHEN regexp_full_match(shipped_date, '\\d{8}') THEN try_strptime(shipped_date, '%Y%m%d')::DATE END"

ACCOUNT_MANIFESTS_SQL = _account_sites_cte() + """,
u AS (SELECT account_id, handler_id, min(business_unit) AS business_unit FROM s GROUP BY ALL)
SELECT u.account_id, u.business_unit, m.manifest_tracking_number, m.shipped_date, m.generator_id,
       m.des_facility_id, m.total_quantity_tons
FROM manifests m JOIN u ON m.generator_id = u.handler_id WHERE starts_with(m.shipped_date, '2024')
"""

SHIPMENT_SUMMARY_SQL = f"""
SELECT generator_id, count(*) AS shipments, count(DISTINCT manifest_tracking_number) AS distinct_manifests,
       min({_SHIPPED}) AS first_shipped, max({_SHIPPED}) AS last_shipped,
       CAST(sum({_TONS}) AS DECIMAL(28,4)) AS total_tons, count(DISTINCT des_facility_id) AS destinations
FROM manifests GROUP BY generator_id
"""

SHIPMENT_LANES_SQL = """
SELECT generator_name, generator_location_state, des_facility_name, des_fac_location_state,
       count(*) AS shipments, CAST(sum(coalesce(TRY_CAST(trim(total_quantity_kg) AS DECIMAL(18,1)), 0)) AS DECIMAL(28,1)) AS kg
FROM manifests WHERE coalesce(generator_name ILIKE '%tarnwell%', false) OR coalesce(des_facility_name ILIKE '%tarnwell%', false)
GROUP BY ALL
"""

GENERATOR_STATS_SQL = f"""
WITH m AS (SELECT DISTINCT ON (manifest_tracking_number) * FROM manifests WHERE starts_with(shipped_date, '2024')),
g AS (SELECT generator_id, count(*) AS manifests, CAST(round(sum({_TONS}), 0) AS DOUBLE) AS tons FROM m GROUP BY ALL)
SELECT count(*) AS generators, CAST(sum(manifests) AS BIGINT) AS manifests_sum, avg(manifests) AS manifests_mean,
       median(manifests)::DOUBLE AS manifests_median, sum(tons) AS tons_sum, avg(tons) AS tons_mean,
       median(tons)::DOUBLE AS tons_median
FROM g
"""

VENDOR_RANKING_SQL = _account_sites_cte() + """,
g AS (SELECT DISTINCT account_id, handler_id FROM s),
am AS (SELECT g.account_id, m.* FROM manifests m JOIN g ON m.generator_id = g.handler_id),
v AS (SELECT account_id, 'transport' AS vendor_type, unnest(transporter_ids) AS vendor_id, manifest_tracking_number FROM am
      UNION ALL SELECT account_id, 'disposal', des_facility_id, manifest_tracking_number FROM am),
d AS (SELECT DISTINCT handler_id AS vendor_id, handler_name AS vendor_name, split_part(contact_email_address, '@', 2) AS domain
      FROM handler_filings WHERE current_record = 'Y')
SELECT v.account_id, v.vendor_type, v.vendor_id, d.vendor_name, d.domain, count(DISTINCT v.manifest_tracking_number) AS manifests
FROM v JOIN d USING (vendor_id) GROUP BY ALL
"""

_QUARTER = "CAST(year(d) AS VARCHAR) || 'Q' || CAST(quarter(d) AS VARCHAR)"

ACCOUNT_VENDOR_TREND_SQL = _account_sites_cte() + f""",
g AS (SELECT DISTINCT account_id, handler_id FROM s),
md AS (SELECT g.account_id, m.manifest_tracking_number, m.transporter_ids, m.des_facility_id, {_SHIPPED} AS d
       FROM manifests m JOIN g ON m.generator_id = g.handler_id),
am AS (SELECT *, {_QUARTER} AS quarter FROM md),
v AS (SELECT account_id, quarter, 'transport' AS vendor_type, unnest(transporter_ids) AS vendor_id, manifest_tracking_number FROM am
      UNION ALL SELECT account_id, quarter, 'disposal', des_facility_id, manifest_tracking_number FROM am),
c AS (SELECT account_id, quarter, vendor_type, vendor_id, count(DISTINCT manifest_tracking_number) AS manifests
      FROM v GROUP BY ALL),
t AS (SELECT account_id, quarter, count(DISTINCT manifest_tracking_number) AS quarter_manifests FROM am GROUP BY ALL)
SELECT c.account_id, c.quarter, vendor_type, vendor_id, manifests,
       round_even(manifests * 1000.0 / quarter_manifests, 0) / 10.0 AS share_pct
FROM c JOIN t ON c.account_id = t.account_id AND c.quarter IS NOT DISTINCT FROM t.quarter
"""

TYPED_MANIFEST_QUALITY_SQL = f"""
WITH m AS (SELECT DISTINCT ON (manifest_tracking_number) * FROM manifests),
f AS (SELECT generator_location_state,
             {_SHIPPED} IS NULL AS no_shipped,
             (CASE WHEN regexp_full_match(received_date, '\\d{{8}}') THEN try_strptime(received_date, '%Y%m%d')::DATE END) IS NULL AS no_received,
             TRY_CAST(trim(total_quantity_kg) AS DECIMAL(18,4)) IS NULL AS no_kg,
             TRY_CAST(trim(total_quantity_tons) AS DECIMAL(18,4)) IS NULL AS no_tons
      FROM m)
SELECT generator_location_state, count(*) AS manifests, count(*) FILTER (WHERE no_shipped) AS no_shipped_date,
       count(*) FILTER (WHERE no_received) AS no_received_date, count(*) FILTER (WHERE no_kg) AS no_kg,
       count(*) FILTER (WHERE no_tons) AS no_tons, count(*) FILTER (WHERE no_shipped OR no_tons) AS unusable,
       round_even(count(*) FILTER (WHERE no_shipped OR no_tons) * 1000.0 / count(*), 0) / 10.0 AS unusable_pct
FROM f GROUP BY ALL
"""

VERIFY_GENERATOR_STATUS_SQL = _account_sites_cte() + f""",
g AS (SELECT generator_id, count(*) AS shipments, count(DISTINCT manifest_tracking_number) AS distinct_manifests,
             max({_SHIPPED}) AS last_shipped, sum({_TONS}) AS tons FROM manifests GROUP BY ALL)
SELECT s.account_id, s.handler_id, s.seq_number, s.generator_status, coalesce(g.shipments, 0) AS shipments,
       coalesce(g.distinct_manifests, 0) AS distinct_manifests, g.last_shipped,
       CAST(coalesce(g.tons, 0) AS DECIMAL(28,4)) AS tons
FROM s LEFT JOIN g ON g.generator_id = s.handler_id
"""

LATEST_SHIPMENTS_SQL = _account_sites_cte() + """,
g AS (SELECT DISTINCT account_id, handler_id FROM s),
m AS (SELECT DISTINCT manifest_tracking_number, shipped_date, generator_id, des_facility_name, total_quantity_tons FROM manifests),
r AS (SELECT g.account_id, m.*, row_number() OVER (PARTITION BY g.account_id
             ORDER BY m.shipped_date DESC NULLS LAST, m.manifest_tracking_number) AS rank
      FROM m JOIN g ON m.generator_id = g.handler_id)
SELECT account_id, CAST(rank AS INTEGER) AS rank, manifest_tracking_number, shipped_date, generator_id,
       des_facility_name, total_quantity_tons FROM r WHERE rank <= 10
"""

DESTINATION_STATE_TOTALS_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM manifests)
SELECT des_fac_location_state, count(DISTINCT manifest_tracking_number) AS manifests,
       CAST(sum({_TONS}) AS DECIMAL(28,4)) AS tons, count(DISTINCT generator_id) AS generators,
       count(DISTINCT des_facility_id) AS destinations
FROM m GROUP BY des_fac_location_state
"""

LATE_MANIFEST_AUDIT_SQL = f"""
WITH m AS (SELECT DISTINCT ON (manifest_tracking_number) * FROM manifests),
d AS (SELECT generator_location_state, {_SHIPPED} AS shipped, CAST(timezone('UTC', loaded_at) AS DATE) AS ld FROM m)
SELECT generator_location_state, date_trunc('month', ld)::DATE AS load_month, count(*) AS manifests,
       count(*) FILTER (WHERE datediff('day', shipped, ld) > 90) AS late, max(datediff('day', shipped, ld)) AS max_lag_days
FROM d WHERE shipped IS NOT NULL GROUP BY ALL
"""

WEEKLY_SNAPSHOT_STAMP_SQL = """
WITH d AS (SELECT loaded_at, CAST(timezone('UTC', loaded_at) AS DATE) AS ld FROM manifests)
SELECT strftime(ld - (isodow(ld) - 1) * INTERVAL 1 DAY, '%Y-%m-%d') || 'T03-00-00-0400' AS snapshot,
       count(*) AS row_count, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM d GROUP BY ALL
"""

TYPED_MANIFESTS_SQL = """
WITH m AS (SELECT DISTINCT ON (manifest_tracking_number) * FROM manifests)
SELECT manifest_tracking_number,
       CASE WHEN regexp_full_match(shipped_date, '\\d{8}') THEN try_strptime(shipped_date, '%Y%m%d')::DATE END AS shipped,
       CASE WHEN regexp_full_match(received_date, '\\d{8}') THEN try_strptime(received_date, '%Y%m%d')::DATE END AS received,
       generator_id, des_facility_id,
       TRY_CAST(trim(total_quantity_kg) AS DECIMAL(18,4)) AS kg, TRY_CAST(trim(total_quantity_tons) AS DECIMAL(18,4)) AS tons,
       TRY_CAST(trim(total_quantity_haz_tons) AS DECIMAL(18,4)) AS haz_tons,
       TRY_CAST(trim(total_quantity_non_haz_tons) AS DECIMAL(18,4)) AS non_haz_tons,
       CAST(len(transporter_ids) AS INTEGER) AS transporter_count, loaded_at
FROM m
"""


WASTE_CODE_PROFILE_SQL = _account_sites_cte() + """,
g AS (SELECT DISTINCT account_id, handler_id FROM s),
am AS (SELECT DISTINCT g.account_id, m.manifest_tracking_number, m.generator_id
       FROM manifests m JOIN g ON m.generator_id = g.handler_id),
c AS (SELECT DISTINCT manifest_tracking_number, line_number, upper(trim(code)) AS waste_code
      FROM (SELECT manifest_tracking_number, line_number, unnest(waste_codes) AS code FROM waste_lines)
      WHERE code IS NOT NULL AND trim(code) <> ''),
t AS (SELECT account_id, count(*) AS account_manifests FROM am GROUP BY ALL)
SELECT am.account_id, c.waste_code, count(DISTINCT am.manifest_tracking_number) AS manifests, count(*) AS lines,
       count(DISTINCT am.generator_id) AS generators,
       round_even(count(DISTINCT am.manifest_tracking_number) * 1000.0 / t.account_manifests, 0) / 10.0 AS share_pct
FROM am JOIN c USING (manifest_tracking_number) JOIN t USING (account_id)
GROUP BY am.account_id, c.waste_code, t.account_manifests
"""

_RECEIVED = _SHIPPED.replace("shipped_date", "received_date")

RECEIPT_LAG_SQL = f"""
WITH m AS (SELECT DISTINCT manifest_tracking_number, des_facility_id, shipped_date, received_date FROM manifests),
l AS (SELECT des_facility_id, {_RECEIVED} AS received, date_diff('day', {_SHIPPED}, {_RECEIVED}) AS lag FROM m)
SELECT des_facility_id, count(*) AS manifests, count(lag) AS received, count(*) FILTER (WHERE received IS NULL) AS unreceived,
       round_even(avg(lag) * 10, 0) / 10 AS mean_lag_days, max(lag) AS max_lag_days,
       count(*) FILTER (WHERE lag > 45) AS late, count(*) FILTER (WHERE lag < 0) AS before_shipped
FROM l GROUP BY des_facility_id
"""

TRANSPORTER_REACH_SQL = f"""
WITH p AS (SELECT DISTINCT unnest(transporter_ids) AS transporter_id, manifest_tracking_number, generator_id,
                  generator_location_state, {_SHIPPED} AS shipped
           FROM manifests),
n AS (SELECT handler_id, min(handler_name) AS transporter_name FROM handler_filings WHERE current_record = 'Y' GROUP BY ALL)
SELECT transporter_id, n.transporter_name, count(DISTINCT manifest_tracking_number) AS manifests,
       count(DISTINCT generator_id) AS generators, count(DISTINCT generator_location_state) AS generator_states,
       min(shipped) AS first_shipped, max(shipped) AS last_shipped
FROM p LEFT JOIN n ON n.handler_id = p.transporter_id
WHERE transporter_id IS NOT NULL
GROUP BY transporter_id, n.transporter_name
"""

AREA_ACTIVITY_SQL = """
SELECT generator_location_state, generator_location_city, count(*) AS rows,
       count(DISTINCT manifest_tracking_number) AS manifests, count(DISTINCT generator_id) AS generators
FROM manifests WHERE shipped_date >= '20240501'
GROUP BY ALL
"""

STATUS_SHIPPING_PROFILE_SQL = f"""
WITH st AS (SELECT DISTINCT handler_id,
                   CASE fed_waste_generator WHEN '1' THEN 'LQG' WHEN '2' THEN 'SQG' WHEN '3' THEN 'VSQG'
                        WHEN 'N' THEN 'Not a Generator' ELSE 'Other' END AS generator_status
            FROM handler_filings WHERE current_record = 'Y'),
m AS (SELECT DISTINCT manifest_tracking_number, generator_id, total_quantity_tons FROM manifests),
g AS (SELECT generator_id, count(*) AS n, sum({_TONS}) AS tons FROM m GROUP BY ALL),
p AS (SELECT generator_status, count(*) AS sites, count(g.n) AS shipping_sites, coalesce(sum(g.n), 0) AS manifests,
             CAST(coalesce(sum(g.tons), 0) AS DECIMAL(28,4)) AS tons
      FROM st LEFT JOIN g ON g.generator_id = st.handler_id GROUP BY generator_status)
SELECT *, CASE WHEN shipping_sites = 0 THEN 0.0 ELSE round_even(manifests::DOUBLE * 10 / shipping_sites, 0) / 10 END
            AS manifests_per_shipping_site,
       CASE WHEN shipping_sites = 0 THEN 0.0 ELSE round_even(tons::DOUBLE * 100 / shipping_sites, 0) / 100 END
            AS tons_per_shipping_site
FROM p
"""
