"""One entry point per named query. Each takes a session and a folder of input tables and
returns a lazy DataFrame (jobs that must store something do so and return the stored table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecost.operators import (
    catalog,
    cleaning,
    clusters,
    codelines,
    estimate,
    generation,
    geo,
    guide,
    model,
    pricing,
    quality,
    sites,
    years,
)
from carecost.plans import jobs
from carecost.plans.inputs import Inputs
from carecost.schema import CODE, PATIENT, REQUESTS_SCHEMA, SERVICES_SCHEMA, SRC_LINE, TYPED_SERVICE_COLUMNS, ZIP
from carecost.sources.sinks import TableStore, is_directory, write_lines, write_records
from carecost.sources.tables import table_path

# ---------------------------------------------------------------- cleaning


def typed_services(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw service rows typed by column name, missing-value tokens as null, patient payment added."""
    return Inputs(spark, base_dir).typed.select(*TYPED_SERVICE_COLUMNS)


def patient_payment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per service row: allowed amount, Medicare payment and their difference."""
    return Inputs(spark, base_dir).typed.select(SRC_LINE, "Avg_Mdcr_Alowd_Amt", "Avg_Mdcr_Pymt_Amt", PATIENT)


def drop_incomplete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Service rows with every loaded column present."""
    rows = cleaning.drop_incomplete(Inputs(spark, base_dir).typed)
    return rows.select(SRC_LINE, "Rndrng_NPI", ZIP, CODE, "Avg_Sbmtd_Chrg", "Avg_Mdcr_Alowd_Amt",
                       "Avg_Mdcr_Pymt_Amt", PATIENT)


def clean_zips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete rows with the ZIP before and after cleaning; placeholder ZIPs dropped."""
    rows = cleaning.drop_incomplete(Inputs(spark, base_dir).typed)
    return cleaning.clean_zips(rows, raw_column="raw_zip").select(SRC_LINE, "raw_zip", ZIP)


def exclude_listed_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned rows whose code is not on the short code list."""
    src = Inputs(spark, base_dir)
    return cleaning.filter_codes(src.located, src.code_list, keep=False).select(SRC_LINE, CODE)


def keep_listed_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned rows whose code is on the short code list."""
    src = Inputs(spark, base_dir)
    return cleaning.filter_codes(src.located, src.code_list, keep=True).select(SRC_LINE, CODE)


def cleaning_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined rows with their first failing reason (stored with the load)."""
    return jobs.store_rejects(Inputs(spark, base_dir))


def duplicate_services(spark: SparkSession, base_dir: str) -> DataFrame:
    """Service rows present more than once, with their number of copies."""
    return quality.duplicate_rows(Inputs(spark, base_dir).services)


def provider_attribute_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Providers spelled differently across rows (name, street or cleaned ZIP)."""
    return quality.attribute_variants(Inputs(spark, base_dir).located)


# ---------------------------------------------------------------- prices


def build_price_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole load job; returns the stored street and code price table."""
    return jobs.load_price_stats(spark, base_dir)


def build_price_stats_by_zip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prices and provider counts per cleaned ZIP and code."""
    return pricing.zip_code_stats(Inputs(spark, base_dir).kept)


def price_stats_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prices, provider counts and rows per state and code."""
    return pricing.state_code_stats(Inputs(spark, base_dir).kept)


def well_served_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Street and code price rows with three or more providers."""
    return pricing.with_min_providers(Inputs(spark, base_dir).price_stats, 3)


def code_price_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """National prices per code with rows, providers and streets."""
    return pricing.code_price_summary(Inputs(spark, base_dir).kept)


def price_spread_by_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spread of the patient's cost across the stored locations of each code."""
    return pricing.price_spread_by_code(Inputs(spark, base_dir).price_stats)


def cheapest_locations(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k cheapest stored locations per code for the patient."""
    return pricing.cheapest_locations(Inputs(spark, base_dir).price_stats, k)


def median_patient_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median patient cost and allowed amount per code."""
    return pricing.median_patient_cost(Inputs(spark, base_dir).kept)


def charge_outliers(spark: SparkSession, base_dir: str, factor: float = 10.0) -> DataFrame:
    """Rows charging at least ``factor`` times their code's median charge."""
    return pricing.charge_outliers(Inputs(spark, base_dir).kept, factor)


def approx_distinct_providers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct providers per state and code."""
    return pricing.approx_distinct_providers(Inputs(spark, base_dir).kept)


def approx_charge_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile charge per code."""
    return pricing.approx_charge_quantiles(Inputs(spark, base_dir).kept)


def load_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row profile of a load: raw rows and columns, kept rows, groups, well-served groups.

    All counts come from the tables that the load stored and from the extract's row count, which
    Parquet files carry in their footers, so no service row is read again.
    """
    src = Inputs(spark, base_dir)
    prices, rejects = jobs.current_load(src)
    raw, dropped = src.services.agg(F.count(F.lit(1)).alias("raw_rows")), rejects.agg(F.count(F.lit(1)).alias("dropped"))
    groups = prices.agg(F.count(F.lit(1)).alias("groups"), F.count_if(F.col("provider_count") >= 3).alias("well_served_groups"))
    one = lambda df: df.withColumn("one", F.lit(1))  # each has one row
    return one(raw).join(one(dropped), "one").join(one(groups), "one").select(
        "raw_rows", F.lit(len(TYPED_SERVICE_COLUMNS) - 1).cast("int").alias("raw_columns"),
        (F.col("raw_rows") - F.col("dropped")).alias("kept_rows"), "groups", "well_served_groups")


def publish_price_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish last year's prices, then this year's, as versions of one new table; describe both."""
    store = TableStore(spark, jobs.export_path(TableStore(spark), "published_prices"))
    for extract in (PRIOR_EXTRACT, "provider_services"):
        store.replace(Inputs(spark, base_dir, extract).price_stats, jobs.PRICE_TABLE, sort_by=[ZIP, CODE],
                      based_on=store.current(jobs.PRICE_TABLE))
    return jobs.price_versions(store)


def preview_price_stats(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` price rows ordered by street, then code (binary order)."""
    return quality.preview(Inputs(spark, base_dir).price_stats, ["Rndrng_Prvdr_St1", CODE], n)


# ---------------------------------------------------------------- lookups and requests


# Stands for the parts of the most requested pair where no question is given.
MOST_REQUESTED = "<most requested>"


# ---------------------------------------------------------------- catalog and descriptions


def _generated(src: Inputs) -> DataFrame:
    return generation.generated_descriptions(generation.parse_responses(src.responses))


def load_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the catalog's three description columns as ``hcpcs_reference``."""
    return jobs.load_catalog(spark, base_dir)


def codes_in_use(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct codes of the price table."""
    return catalog.distinct_codes(Inputs(spark, base_dir).price_stats, CODE)


def missing_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes in use that the catalog does not describe."""
    src = Inputs(spark, base_dir)
    return catalog.missing_codes(src.price_stats, src.catalog)


def unused_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog codes no price row uses."""
    src = Inputs(spark, base_dir)
    return catalog.unused_codes(src.price_stats, src.catalog)


def code_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row count of codes in use, missing from the catalog and described."""
    src = Inputs(spark, base_dir)
    return catalog.code_coverage(src.price_stats, src.catalog)


def describe_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each catalog row with its chosen description."""
    src = Inputs(spark, base_dir)
    return catalog.describe_catalog(src.catalog, _generated(src))


def generated_only(spark: SparkSession, base_dir: str, null_aware: bool = True) -> DataFrame:
    """Generated descriptions of codes the catalog lacks (SQL NOT IN semantics by default)."""
    src = Inputs(spark, base_dir)
    return catalog.generated_only(_generated(src), src.catalog, null_aware)


def merge_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The merged code and description table, stored as ``hcpcs_full``."""
    src = Inputs(spark, base_dir)
    return TableStore(spark).replace(catalog.merge_descriptions(src.catalog, _generated(src)), jobs.FULL_TABLE)


def attach_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Street, code and the description each price row receives (a new table version)."""
    src = Inputs(spark, base_dir)
    pairs = catalog.merge_descriptions(src.catalog, _generated(src))
    described = catalog.attach_descriptions(src.price_stats, pairs)
    stored = TableStore(spark).replace(described, jobs.DESCRIBED_TABLE)
    return stored.select("Rndrng_Prvdr_St1", CODE, "HCPCS_Description")


def catalog_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes with two or more different merged descriptions."""
    src = Inputs(spark, base_dir)
    return catalog.catalog_conflicts(catalog.merge_descriptions(src.catalog, _generated(src)))


def enrich_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole description job over the recorded model answers."""
    return jobs.enrich_descriptions(spark, base_dir)


def code_list_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """The short code list as a dictionary, the last line of a code winning."""
    return catalog.code_list_map(Inputs(spark, base_dir).code_list)


# ---------------------------------------------------------------- description generation


def batch_codes(spark: SparkSession, base_dir: str, size: int = 100) -> DataFrame:
    """Missing codes cut into sorted batches."""
    return generation.batch_codes(missing_codes(spark, base_dir), size)


def build_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One model prompt per batch of missing codes."""
    return generation.build_prompts(batch_codes(spark, base_dir))


def repair_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repaired text of the recorded model answers."""
    return generation.repair_responses(Inputs(spark, base_dir).responses)


def parse_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code and description pairs of the answers that are one strict JSON object."""
    return generation.parse_responses(Inputs(spark, base_dir).responses)


def parse_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed calls and unparseable answers."""
    return generation.parse_failures(Inputs(spark, base_dir).responses)


def generated_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The generated dictionary, stored as ``hcpcs_generated``."""
    return jobs.generated_dictionary(spark, base_dir)


def export_generated_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the generated dictionary as JSON records and return them read back."""
    store = TableStore(spark)
    path = jobs.export_path(store, "generated_records")
    write_records(_generated(Inputs(spark, base_dir)), path)
    return spark.read.schema("HCPCS_Cd string, short_description string").json(path)


# ---------------------------------------------------------------- code list text


def split_code_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code and description of every line with a tab."""
    return codelines.split_code_lines(Inputs(spark, base_dir).code_lines)


def export_description_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the raw descriptions one per line in file order; return line numbers and texts."""
    split = codelines.split_code_lines(Inputs(spark, base_dir).code_lines)
    write_lines(split, "description", jobs.export_path(TableStore(spark), "description_lines"), "line_no")
    return split.select("line_no", "description")


def expand_abbreviations(spark: SparkSession, base_dir: str, leading_space: bool = True,
                         ignore_case: bool = False) -> DataFrame:
    """Each split line with its description's abbreviations expanded."""
    src = Inputs(spark, base_dir)
    return codelines.expand_descriptions(codelines.split_code_lines(src.code_lines),
                                         src.abbreviations, leading_space, ignore_case)


def build_code_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole text job; returns one expanded description per code."""
    return jobs.build_code_mapping(spark, base_dir)


def unknown_abbreviations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Description words the dictionary does not cover, with counts."""
    src = Inputs(spark, base_dir)
    return codelines.unknown_words(src.code_lines, src.abbreviations)


def expand_catalog_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog short descriptions with abbreviations expanded."""
    src = Inputs(spark, base_dir)
    described = src.catalog.where(F.col("short_description").isNotNull()).select(
        F.col("HCPC").alias("hcpcs_cd"), "short_description")
    return codelines.with_expansion(described, "short_description", src.abbreviations)


def code_line_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes on several lines and the line that wins."""
    return codelines.code_line_repeats(Inputs(spark, base_dir).code_lines)


# ---------------------------------------------------------------- providers and places


def provider_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per provider as first given in the extract."""
    return geo.provider_directory(Inputs(spark, base_dir).located)


def format_address(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-line postal address per provider."""
    return geo.format_address(provider_directory(spark, base_dir))


def geocode_providers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place providers by address, else ZIP centroid; stored as ``provider_locations``."""
    return jobs.geocode_providers(spark, base_dir)


def geocode_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row count of providers placed by address, by ZIP, and not placed."""
    src = Inputs(spark, base_dir)
    placed = geo.geocode(geo.provider_directory(src.located), src.address_points, src.zip_centroids)
    return geo.geocode_summary(placed)


def provider_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    """Practice sites: providers linked through shared street and ZIP, transitively."""
    return sites.provider_sites(Inputs(spark, base_dir).located)


def provider_clusters(spark: SparkSession, base_dir: str, k: int = 12) -> DataFrame:
    """Geocoded providers clustered into ``k`` service areas."""
    src = Inputs(spark, base_dir)
    placed = geo.geocode(geo.provider_directory(src.located), src.address_points, src.zip_centroids)
    return clusters.provider_clusters(placed, k)


# ---------------------------------------------------------------- models and estimates


def predict_patient_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out service rows with their patient cost and the model's prediction."""
    return model.predict_patient_cost(Inputs(spark, base_dir).kept)


def estimate_missing_prices(spark: SparkSession, base_dir: str, radius_km: float = 100.0) -> DataFrame:
    """Estimated prices for requested pairs without a stored price."""
    src = Inputs(spark, base_dir)
    return estimate.estimate_missing_prices(jobs.current_load(src)[0], src.kept, src.requests, src.zip_centroids,
                                            radius_km)


# ---------------------------------------------------------------- streams


def price_index_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allowed-amount and patient-cost price index of every state against national prices."""
    return pricing.state_price_index(Inputs(spark, base_dir).kept)


def provider_price_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each provider's patient cost rank among the providers of its state and code."""
    return pricing.provider_price_rank(Inputs(spark, base_dir).kept)


# ---------------------------------------------------------------- two yearly extracts

PRIOR_EXTRACT = "provider_services_prior"


def price_drift_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Street and code prices of this year's and last year's extract side by side."""
    return years.price_drift(Inputs(spark, base_dir, PRIOR_EXTRACT).price_stats, Inputs(spark, base_dir).price_stats)


def like_for_like_inflation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price rise per state of services that the same provider billed in both years."""
    place = {"Place_Of_Srvc": "Place_Of_Srvc"}
    return years.like_for_like_inflation(Inputs(spark, base_dir, PRIOR_EXTRACT).kept_with(place),
                                         Inputs(spark, base_dir).kept_with(place), "Place_Of_Srvc")


def provider_changes_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Providers that are new, gone, moved, renamed or the same since last year."""
    return years.provider_changes(geo.provider_directory(Inputs(spark, base_dir, PRIOR_EXTRACT).located),
                                  provider_directory(spark, base_dir))


def check_new_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing, distinct and unseen values of each loaded column against last year's extract."""
    return years.compare_columns(Inputs(spark, base_dir, PRIOR_EXTRACT).typed, Inputs(spark, base_dir).typed)


# ---------------------------------------------------------------- guidance for patients


def patient_spending(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated total patient spending per procedure and its share of all spending."""
    return guide.patient_spending(Inputs(spark, base_dir).located)


def related_procedures(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For each procedure the ``k`` others that the same providers most often offer."""
    return guide.related_procedures(Inputs(spark, base_dir).kept, k)


def best_offers_for_requests(spark: SparkSession, base_dir: str, radius_km: float = 50.0) -> DataFrame:
    """The cheapest location within ``radius_km`` of each request, and the area's mean cost."""
    src = Inputs(spark, base_dir)
    return guide.best_offers(jobs.current_load(src)[0], src.requests, src.zip_centroids, radius_km)


def _placed_providers(src: Inputs) -> DataFrame:
    return geo.geocode(geo.provider_directory(src.located), src.address_points, src.zip_centroids)


def price_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean patient cost per procedure and map cell at five zoom levels."""
    src = Inputs(spark, base_dir)
    return guide.price_map(src.kept, _placed_providers(src))


def suggest_addresses(spark: SparkSession, base_dir: str, max_edits: int = 4) -> DataFrame:
    """The closest known address for providers placed by ZIP only, or not at all."""
    src = Inputs(spark, base_dir)
    return geo.suggest_addresses(_placed_providers(src), src.address_points, max_edits)
