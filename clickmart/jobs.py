"""Job entry points: each takes a session and a source folder and returns a DataFrame.

The source folder holds the input tables as ``<name>.parquet``. Jobs that
write (warehouse builds, loads, exports) write under the session's SQL
warehouse folder; see ``clickmart.session.warehouse_root``.
"""

from __future__ import annotations

import logging
from hashlib import md5

from pyspark.sql import DataFrame, SparkSession

from clickmart.operators.catalog import Catalog
from clickmart.operators.versions import commit_version, new_version, publish, publish_lines, read_current
from clickmart.plans.marts import Marts
from clickmart.plans.warehouse import DIMENSIONS, FACTS, Star
from clickmart.session import apply_job_settings, warehouse_root
from clickmart.sources.tables import RawTables, tables_state
from clickmart.sources.tables import read_table as _read_table


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read an input table, after applying the session settings jobs rely on."""
    apply_job_settings(spark)
    return _read_table(spark, root, name)


def _star(spark: SparkSession, root: str) -> Star:
    """The star schema over the tables in ``root``; each model is computed when a job asks for it."""
    apply_job_settings(spark)
    return Star(RawTables.read(spark, root))


_SOURCES = ["raw_event", "raw_ip_location", "raw_product", "exchange_rate_monthly"]


def _marts(spark: SparkSession, root: str) -> Marts:
    """The written marts of the session's warehouse, as built from the tables in ``root``."""
    apply_job_settings(spark)
    return Marts(RawTables.read(spark, root), f"{warehouse_root(spark)}/marts", tables_state(spark, root, _SOURCES))


def _rebuilt(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Write a mart anew, make it current and return its rows."""
    marts = _marts(spark, root)
    marts.build(name)
    return marts.read(name)[0]


def _output(spark: SparkSession, name: str) -> str:
    """Folder of a job's output, which keeps one version per run."""
    return f"{warehouse_root(spark)}/{name}"


def _report(spark: SparkSession, name: str, counts: dict[str, int]) -> None:
    """Keep the counts of a run as a table."""
    publish(spark.createDataFrame([tuple(counts.values())], ", ".join(f"{c} long" for c in counts)), _output(spark, f"run_reports/{name}"))


# --- staging views -----------------------------------------------------------

def stg_checkout_success(spark: SparkSession, root: str) -> DataFrame:
    """Completed checkouts with renamed IDs and UTC and local order times."""
    return _star(spark, root).stg_checkout_success


def stg_cart_product(spark: SparkSession, root: str) -> DataFrame:
    """One row per cart item of each checkout with parsed price and currency code."""
    return _star(spark, root).stg_cart_product


def stg_ip_location(spark: SparkSession, root: str) -> DataFrame:
    """Loaded IP locations with warehouse column names."""
    return _star(spark, root).stg_ip_location


def stg_product(spark: SparkSession, root: str) -> DataFrame:
    """Crawled products with warehouse column names."""
    return _star(spark, root).stg_product


def stg_exchange_rate(spark: SparkSession, root: str) -> DataFrame:
    """Flat exchange rates read safely as decimals."""
    return _star(spark, root).stg_exchange_rate


# --- dimensions and facts: each job writes its mart and makes it current ---------

def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension: one current row per user ID with normalised email."""
    return _rebuilt(spark, root, "dim_customer")


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension over every product ID seen in events."""
    return _rebuilt(spark, root, "dim_product")


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension over event dates and rate months."""
    return _rebuilt(spark, root, "dim_date")


def dim_location(spark: SparkSession, root: str) -> DataFrame:
    """Location dimension of distinct country/region/city tuples."""
    return _rebuilt(spark, root, "dim_location")


def dim_device(spark: SparkSession, root: str) -> DataFrame:
    """Device dimension with latest user agent and resolution."""
    return _rebuilt(spark, root, "dim_device")


def dim_store(spark: SparkSession, root: str) -> DataFrame:
    """Store dimension with latest domain and label."""
    return _rebuilt(spark, root, "dim_store")


def dim_currency(spark: SparkSession, root: str) -> DataFrame:
    """Currency dimension with names and symbols."""
    return _rebuilt(spark, root, "dim_currency")


def fact_exchange_rate(spark: SparkSession, root: str) -> DataFrame:
    """Monthly exchange-rate fact keyed by currency and month."""
    return _rebuilt(spark, root, "fact_exchange_rate")


def fact_sales_order_detail(spark: SparkSession, root: str) -> DataFrame:
    """Sales fact: one row per purchased cart item with keys and USD amounts."""
    return _rebuilt(spark, root, "fact_sales_order_detail")


def product_universe(spark: SparkSession, root: str) -> DataFrame:
    """Every product ID mentioned by any event."""
    from clickmart.plans.dimensions import product_universe as universe

    return universe(read_table(spark, root, "raw_event"))


def load_rate_seeds(spark: SparkSession, root: str) -> DataFrame:
    """The monthly exchange-rate seed with its declared types."""
    from clickmart.sources.tables import read_rate_seed

    return read_rate_seed(read_table(spark, root, "exchange_rate_monthly"))


# --- reports -------------------------------------------------------------------

def _fact_and(spark: SparkSession, root: str, *dims: str) -> list[DataFrame]:
    """The written sales fact and dimensions; only those out of date are built."""
    return _marts(spark, root).read("fact_sales_order_detail", *dims)


def executive_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline US-dollar revenue, orders, customers, units and lines."""
    from clickmart.plans import reports

    return reports.executive_kpis(*_fact_and(spark, root))


def revenue_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily US-dollar revenue, orders and units."""
    from clickmart.plans import reports

    return reports.revenue_by_day(*_marts(spark, root).read("sales_days"))


def revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly US-dollar revenue and orders with calendar attributes."""
    from clickmart.plans import reports

    return reports.revenue_by_month(*_marts(spark, root).read("sales_days", "dim_date"))


def revenue_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly US-dollar revenue, orders and units."""
    from clickmart.plans import reports

    return reports.revenue_by_quarter(*_marts(spark, root).read("sales_days", "dim_date"))


def revenue_by_store(spark: SparkSession, root: str) -> DataFrame:
    """US-dollar revenue and orders per store."""
    from clickmart.plans import reports

    return reports.revenue_by_store(*_fact_and(spark, root, "dim_store"))


def revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    """US-dollar revenue per shopper country located by checkout IP."""
    from clickmart.plans import reports

    return reports.revenue_by_country(*_fact_and(spark, root, "dim_location"))


def revenue_by_region(spark: SparkSession, root: str) -> DataFrame:
    """US-dollar revenue per country and region."""
    from clickmart.plans import reports

    return reports.revenue_by_region(*_fact_and(spark, root, "dim_location"))


def customer_distribution_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Distinct buying customers per country."""
    from clickmart.plans import reports

    return reports.customer_distribution_by_country(*_fact_and(spark, root, "dim_location"))


def approx_distinct_customers_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimate of distinct buying customers per country."""
    from clickmart.plans import reports

    return reports.approx_distinct_customers_by_country(*_fact_and(spark, root, "dim_location"))


def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Ten products with the highest US-dollar revenue."""
    from clickmart.plans import reports

    return reports.top_products_by_revenue(*_fact_and(spark, root, "dim_product"))


def top_products_by_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Ten products with the most units sold."""
    from clickmart.plans import reports

    return reports.top_products_by_quantity(*_fact_and(spark, root, "dim_product"))


def revenue_by_store_currency_month(spark: SparkSession, root: str) -> DataFrame:
    """Local and US-dollar sales per store, currency and order month."""
    from clickmart.plans import reports

    return reports.revenue_by_store_currency_month(*_fact_and(spark, root, "dim_store"))


def missing_rate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines without a US-dollar rate, per currency and month."""
    from clickmart.plans import reports

    return reports.missing_rate_lines(*_fact_and(spark, root))


def product_view_to_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Per product: detail views and cart adds against orders and units."""
    from clickmart.plans import products, reports

    star = _star(spark, root)
    return reports.product_view_to_purchase(products.product_references(star.raw.raw_event), star.stg_cart_product)


def refresh_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Write every figure and chart of the sales dashboard from one state of the marts and make them current together."""
    from clickmart.plans.dashboard import DASHBOARD_MARTS, dashboard

    marts = _marts(spark, root)
    rows = dashboard(*marts.read(*DASHBOARD_MARTS))
    marts.catalog.switch({"dashboard": marts.catalog.write("dashboard", rows, built_from=marts.state)})
    return marts.catalog.read("dashboard")


# --- shopper behaviour -----------------------------------------------------------

def visitor_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visits per device, with landing page and steps towards a purchase."""
    from clickmart.plans import behaviour

    return behaviour.visitor_sessions(read_table(spark, root, "raw_event"))


def revenue_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    """US-dollar revenue per campaign that last brought the buyer's device."""
    from clickmart.plans import behaviour

    return behaviour.revenue_by_campaign(*_fact_and(spark, root), read_table(spark, root, "raw_event"))


def abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    """Products left in the cart after a device's last checkout, with an email address to remind the shopper."""
    from clickmart.plans import customers

    return customers.abandoned_carts(read_table(spark, root, "raw_event"))


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """What each shopper bought over all accounts and email addresses; also writes the person of each of these."""
    from clickmart.plans import customers

    raw = read_table(spark, root, "raw_event")
    publish(customers.recognise_persons(raw), _output(spark, "persons"))
    return customers.customer_lifetime_value(raw, *_fact_and(spark, root), read_current(spark, _output(spark, "persons")))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products bought in the same checkout, with their lift."""
    from clickmart.plans import behaviour

    return behaviour.products_bought_together(read_table(spark, root, "raw_event"))


# --- quality, profiling, events, privacy ---------------------------------------

def _models(spark: SparkSession, root: str) -> tuple[dict[str, DataFrame], dict[str, dict[str, int]]]:
    """The nine written marts, and the rows that break each row rule as counted when they were written."""
    marts, names = _marts(spark, root), DIMENSIONS + FACTS
    models = dict(zip(names, marts.read(*names), strict=True))
    return models, {name: entry.failures for name, entry in marts.catalog.entries().items()}


def schema_tests(spark: SparkSession, root: str) -> DataFrame:
    """All 62 declared column and table checks over the nine warehouse models."""
    from clickmart.plans import quality

    models, counted = _models(spark, root)
    return quality.run_checks(models, counted=counted)


def key_integrity_checks(spark: SparkSession, root: str) -> DataFrame:
    """Surrogate keys present and unique; rates unique per currency and month."""
    from clickmart.plans import quality

    return quality.key_integrity_checks(_models(spark, root)[0])


def fact_quality_tests(spark: SparkSession, root: str) -> DataFrame:
    """The nine singular rules on the sales fact, one row per violation."""
    from clickmart.plans import quality

    return quality.fact_quality_tests(*_fact_and(spark, root))


def range_checks(spark: SparkSession, root: str) -> DataFrame:
    """Declared value ranges on the date dimension and both facts."""
    from clickmart.plans import quality

    return quality.range_checks(*_models(spark, root))


def orphan_fact_keys(spark: SparkSession, root: str) -> DataFrame:
    """Fact foreign keys pointing to no dimension row."""
    from clickmart.plans import quality

    return quality.orphan_fact_keys(_models(spark, root)[0])


def duplicate_products(spark: SparkSession, root: str) -> DataFrame:
    """Product IDs held more than once in the crawl results."""
    from clickmart.plans import quality

    return quality.duplicate_products(read_table(spark, root, "raw_product"))


def ip_match_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Event rows with an IP that find (or miss) a loaded location."""
    from clickmart.plans import quality

    return quality.ip_match_coverage(read_table(spark, root, "raw_event"), read_table(spark, root, "raw_ip_location"))


def _raw_dict(spark: SparkSession, root: str) -> dict:
    return {t: read_table(spark, root, t) for t in ["raw_event", "raw_ip_location", "raw_product"]}


def profile_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Row, NULL and exact distinct counts of profiled raw columns."""
    from clickmart.plans import profiling

    return profiling.profile_raw_tables(_raw_dict(spark, root))


def approx_profile_raw_event(spark: SparkSession, root: str) -> DataFrame:
    """Exact NULL counts and sketch distinct counts of event columns."""
    from clickmart.plans import profiling

    return profiling.approx_profile(read_table(spark, root, "raw_event"))


def describe_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the raw tables with position, type and nullability."""
    from clickmart.plans import profiling

    return profiling.describe_tables(spark, _raw_dict(spark, root))


def event_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Loaded rows and distinct events per event type, plus a total."""
    from clickmart.plans import events

    return events.event_type_counts(read_table(spark, root, "raw_event"))


def dedup_raw_event(spark: SparkSession, root: str) -> DataFrame:
    """Write the event table without repeated rows; one row per event with the number of loaded copies."""
    from clickmart.plans import events

    publish(events.dedup_events(read_table(spark, root, "raw_event")), _output(spark, "deduplicated_events"))
    return read_current(spark, _output(spark, "deduplicated_events")).select("event_id", "collection", "time_stamp", "copies")


def event_options(spark: SparkSession, root: str) -> DataFrame:
    """Product options chosen on events, one row per option."""
    from clickmart.plans import events

    return events.event_options(read_table(spark, root, "raw_event"))


def mask_customer_pii(spark: SparkSession, root: str) -> DataFrame:
    """Checkout contacts as a non-admin user sees them."""
    from clickmart.plans import privacy

    return privacy.checkout_contacts(_star(spark, root).stg_checkout_success, role="analyst")


def checkout_customer_email(spark: SparkSession, root: str) -> DataFrame:
    """One unnormalised email per customer from checkouts, latest first."""
    from clickmart.plans import history

    return history.checkout_customer_email(_star(spark, root).stg_checkout_success)


def currency_alias_audit(spark: SparkSession, root: str) -> DataFrame:
    """How each raw cart currency text maps to a code, with line counts."""
    from clickmart.plans import audits

    return audits.currency_alias_audit(_star(spark, root).stg_checkout_success)


def price_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Cart lines whose raw price is missing, unparsed or negative."""
    from clickmart.plans import audits

    return audits.price_parse_failures(_star(spark, root).stg_checkout_success)


# --- product crawl ----------------------------------------------------------------

def export_product_references(spark: SparkSession, root: str) -> DataFrame:
    """Write one product reference per product event, by event type, for crawling product names."""
    from clickmart.plans import products

    references = products.product_references(read_table(spark, root, "raw_event"))
    return publish_lines(references, _output(spark, "crawl/references"), partition_by="source_event")


def events_by_type_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the product references of each event type to an output of its own; lines per output."""
    from clickmart.plans import products

    target = new_version(spark, f"{warehouse_root(spark)}/product_references")
    return products.export_references_by_type(products.product_references(read_table(spark, root, "raw_event")), target)


def distinct_product_urls(spark: SparkSession, root: str) -> DataFrame:
    """Write one URL per product to crawl, detail pages first."""
    from clickmart.plans import products

    target = new_version(spark, _output(spark, "crawl/product_urls"))
    _report(spark, "product_urls", products.write_product_urls(products.references_with_time(read_table(spark, root, "raw_event")), target))
    return spark.read.schema("product_id string, url string").json(target)


def pending_crawl_products(spark: SparkSession, root: str) -> DataFrame:
    """Products still to crawl: no crawl outcome of any status yet."""
    from clickmart.plans import products

    urls = products.distinct_product_urls(products.references_with_time(read_table(spark, root, "raw_event")))
    return products.pending_products(urls, read_table(spark, root, "raw_product"))


def extract_page_titles(spark: SparkSession, root: str) -> DataFrame:
    """Product title of every successful fetched page."""
    from clickmart.plans import products

    return products.page_titles(read_table(spark, root, "fetch_responses"))


def name_products_first_pass(spark: SparkSession, root: str) -> DataFrame:
    """Write the crawl outcomes of first attempts, successes and failures apart: name or failure reason."""
    from clickmart.plans import products

    outcomes = products.first_pass_outcomes(read_table(spark, root, "fetch_responses"))
    return publish_lines(outcomes, _output(spark, "crawl/first_pass"), partition_by="status")


def retry_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Write the input of the retry pass: first-pass failures flagged when worth retrying."""
    from clickmart.plans import products

    candidates = products.retry_candidates(products.first_pass_outcomes(read_table(spark, root, "fetch_responses")))
    return publish_lines(candidates, _output(spark, "crawl/retry_input"))


def resolve_retry_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Write one final crawl outcome per product, failures apart, and the successes as raw product rows."""
    from clickmart.plans import products

    final = publish_lines(products.resolve_attempts(read_table(spark, root, "fetch_responses")), _output(spark, "crawl/final"), partition_by="status")
    publish(products.outcomes_as_raw_products(final), _output(spark, "crawl/raw_product"))
    return final


def crawl_run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Products, successes and failures of the first pass and after retries."""
    from clickmart.plans import products

    responses = read_table(spark, root, "fetch_responses")
    return products.crawl_run_metrics(products.first_pass_outcomes(responses), products.resolve_attempts(responses))


# --- IPs ----------------------------------------------------------------------------

def export_unique_ips(spark: SparkSession, root: str) -> DataFrame:
    """Write the distinct visitor IPs in binary string order."""
    from clickmart.plans import geo

    # Files are read in any order, so the rows are sorted again.
    return publish_lines(geo.unique_ips(read_table(spark, root, "raw_event")), _output(spark, "unique_ips")).orderBy("ip")


def geolocate_ips(spark: SparkSession, root: str) -> DataFrame:
    """Write the location (or error) of each distinct visitor IP: those found as CSV, all as JSON lines."""
    from clickmart.plans import geo

    located = geo.geolocate(geo.distinct_ips(read_table(spark, root, "raw_event")), read_table(spark, root, "ip_ranges"))
    target = new_version(spark, _output(spark, "ip_locations"))
    _report(spark, "ip_locations", geo.write_geo_outputs(located, f"{target}/found", f"{target}/all"))
    commit_version(spark, target)
    return spark.read.schema(located.schema).json(f"{target}/all")


def ip_range_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Inverted and overlapping ranges of the IP range table."""
    from clickmart.plans import geo

    return geo.range_problems(read_table(spark, root, "ip_ranges"))


def customer_email_history(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's email versions from all events as validity intervals."""
    from clickmart.plans import history

    return history.email_history(read_table(spark, root, "raw_event"))


# --- export, load and landing files ---------------------------------------------

def export_event_landing(spark: SparkSession, root: str) -> DataFrame:
    """Publish every source document as a fixed 24-column event row in landing files; rejects are kept apart."""
    from clickmart.schemas import RAW_EVENT
    from clickmart.sources import documents

    target = new_version(spark, _output(spark, "event_landing"))
    _report(spark, "event_landing", documents.export_events(read_table(spark, root, "event_docs"), target, f"{target}/rejected"))
    commit_version(spark, target)
    return spark.read.schema(RAW_EVENT).json(f"{target}/raw/event")


def sample_export_rows(spark: SparkSession, root: str) -> DataFrame:
    """Dry run: the first 10,000 documents in scan order, normalised."""
    from clickmart.sources import documents

    sample = documents.sample_documents(read_table(spark, root, "event_docs"))
    return documents.normalized_events(sample).select("event_id", "collection", "time_stamp", "user_id_db", "product_id", "order_id")


def _load(spark: SparkSession, root: str, table: str) -> DataFrame:
    from clickmart.sources import landing

    rows, _report = landing.load_raw_table(read_table(spark, root, "landing_files"), table, f"{warehouse_root(spark)}/raw/{table}")
    return rows


def reload_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Replace all raw tables from the landing files; rows, bad lines and status per table."""
    from clickmart.sources import landing

    return landing.reload_raw_tables(read_table(spark, root, "landing_files"), f"{warehouse_root(spark)}/raw")


def publish_validated_files(spark: SparkSession, root: str) -> DataFrame:
    """Publish the landing files without a bad line and return their lines; the others are listed in ``held_back_files``."""
    from clickmart.sources import landing

    target = new_version(spark, f"{warehouse_root(spark)}/published_files")
    held_back = landing.publish_valid_files(read_table(spark, root, "landing_files"), target)
    publish(held_back, f"{warehouse_root(spark)}/held_back_files")
    return landing.read_published_lines(spark, target)


def export_landing_zone(spark: SparkSession, root: str) -> DataFrame:
    """Publish events, IP locations and crawled products as landing files; rows published and rejected per prefix."""
    from clickmart.plans import geo, products
    from clickmart.sources import documents

    docs = read_table(spark, root, "event_docs")
    located = geo.geolocate(documents.document_ips(docs), read_table(spark, root, "ip_ranges"))
    crawled = products.outcomes_as_raw_products(products.resolve_attempts(read_table(spark, root, "fetch_responses")))
    target = new_version(spark, f"{warehouse_root(spark)}/landing_zone")
    report = documents.export_landing_zone(docs, located, crawled, target, new_version(spark, f"{warehouse_root(spark)}/rejected_documents"))
    commit_version(spark, target)
    events = report.pop("raw/event")
    rows = [("raw/event/", events["written"], events["rejected"])] + [(f"{prefix}/", n, 0) for prefix, n in report.items()]
    return spark.createDataFrame(rows, "prefix string, rows_published long, rows_rejected long")


def source_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every field of the source documents at every depth, with its JSON types and how often they occur."""
    from clickmart.plans import profiling

    return profiling.document_fields(read_table(spark, root, "event_docs"))


def load_raw_event(spark: SparkSession, root: str) -> DataFrame:
    """Event landing lines loaded against the raw_event schema, within the bad-line budget."""
    return _load(spark, root, "raw_event")


def load_raw_ip_location(spark: SparkSession, root: str) -> DataFrame:
    """IP-location landing lines loaded against their schema."""
    return _load(spark, root, "raw_ip_location")


def load_raw_product(spark: SparkSession, root: str) -> DataFrame:
    """Product crawl landing lines loaded against their schema."""
    return _load(spark, root, "raw_product")


def validate_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Good, bad and blank lines per landing file; the files are published only if none has a bad line."""
    from clickmart.sources import landing

    try:
        return landing.publish_validated(read_table(spark, root, "landing_files"), new_version(spark, _output(spark, "validated_files")))
    except landing.LandingValidationFailed as stopped:
        logging.getLogger(__name__).error("nothing published: %s", stopped)
        return stopped.report


def landing_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Put the landing lines that fail to load in the quarantine table, with the table they were meant for."""
    from clickmart.sources import landing

    rejects = landing.rejected_lines(read_table(spark, root, "landing_files"))
    run = md5(tables_state(spark, root, ["landing_files"]).encode(), usedforsecurity=False).hexdigest()
    return landing.quarantine_lines(Catalog(spark, _output(spark, "quarantine")), rejects, run)


def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the star schema under the session's warehouse folder; row count per model."""
    apply_job_settings(spark)
    from clickmart.plans.warehouse import build_warehouse as build

    return build(spark, RawTables.read(spark, root), warehouse_root(spark), state=tables_state(spark, root, _SOURCES))


def refresh_warehouse_from_source(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole chain from source documents, IP ranges and fetched pages to sales lines with readable names."""
    from clickmart.plans.refresh import refresh_from_source
    from clickmart.sources.tables import read_rate_seed

    return refresh_from_source(
        read_table(spark, root, "event_docs"), read_table(spark, root, "ip_ranges"), read_table(spark, root, "fetch_responses"),
        read_rate_seed(read_table(spark, root, "exchange_rate_monthly")), _output(spark, "refresh"))


def crawled_raw_products(spark: SparkSession, root: str) -> DataFrame:
    """Final crawl successes shaped as raw product rows, the input of the product dimension."""
    from clickmart.plans import products

    return products.outcomes_as_raw_products(products.resolve_attempts(read_table(spark, root, "fetch_responses")))
