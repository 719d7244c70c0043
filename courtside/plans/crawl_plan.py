"""Which pages a year's load needs, and which of them must still be fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside import model
from courtside.plans.pages import DEFAULT_YEAR, loaded_flags
from courtside.plans.store import Store
from courtside.session import materialize
from courtside.sources import crawl as CR


def stats_url(base: Column, kind: Column, family: Column, page: Column) -> Column:
    """Address of a statistics page; international leagues have one more filter in theirs."""
    filters = F.when(kind == "international", "/All/All").otherwise("/All")
    return F.concat(base, F.lit("/"), family, filters, F.lit("/player/All/asc/"), page.cast("string"))


def needed_stats_pages(sources: DataFrame, held: DataFrame, page_size: int = model.PAGE_SIZE) -> DataFrame:
    """Statistics pages that ``sources`` (source_rank, kind, base) need, as far as is known.

    A listing goes on after each page that is full in all families.  ``held`` has the
    url and the body rows of the pages with a main table.
    """
    base, family, page = CR.stats_page_key(F.col("url"))
    known = held.select("url", "rows", base.alias("base"), family.alias("family"), page.alias("page"))
    own = sources.select("base", "kind").distinct()
    known = known.join(own, "base").where(F.col("url") == stats_url(*map(F.col, ("base", "kind", "family", "page"))))
    full = (known.where(F.col("rows") >= page_size).groupBy("base", "kind", "page").agg(F.countDistinct("family").alias("n"))
            .where((F.col("n") == len(model.FAMILIES)) & (F.col("page") >= 1)))
    place = F.row_number().over(Window.partitionBy("base", "kind").orderBy("page"))
    row = full.withColumn("place", place).where("place = page").groupBy("base", "kind").agg(F.max("page").alias("full"))
    pages = F.explode(F.sequence(F.lit(1), F.coalesce("full", F.lit(0)) + 1)).alias("page")
    families = F.explode(F.array(*map(F.lit, model.FAMILIES))).alias("family")
    return (sources.join(row, ["base", "kind"], "left").select("source_rank", "base", "kind", pages).select("*", families)
            .select("source_rank", stats_url(*map(F.col, ("base", "kind", "family", "page"))).alias("url"), "page"))


def pages_to_crawl(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Every page the year's load needs, with the fetch that is held and the attempts so far.

    A page without a page_id must still be fetched.  When full pages arrive,
    the next run may list more.
    """
    store = Store(spark, root)
    manifest = CR.source_manifest(CR.extract_options(store.crawl, navigation_only=True), year).transform(materialize)
    flags = loaded_flags(manifest, store.per36).where("NOT loaded").select("source_rank").distinct()
    sources = manifest.join(flags, "source_rank").select("source_rank", "kind", F.col("stats_url").alias("base")).transform(materialize)
    fetched = CR.latest_fetches(store.crawl).select("url", "page_id").transform(materialize)
    rows = (CR.current_rows(store.crawl, require_complete=True, sources=sources).where("table_no = 0")
            .groupBy("page_id").agg(F.count("row_no").alias("rows")))
    held = fetched.join(rows, "page_id").transform(materialize)
    rosters = manifest.select("source_rank", F.col("roster_url").alias("url"), F.lit(None).cast("int").alias("page"))
    needed = rosters.unionByName(needed_stats_pages(sources, held)).groupBy("url").agg(F.min("source_rank").alias("source_rank"), F.min("page").alias("page"))
    usable = fetched.where(~CR.stats_page(F.col("url"))).unionByName(held.select("url", "page_id"))
    attempts = store.crawl.groupBy("url").agg(F.count(F.lit(1)).alias("attempts"))
    return (needed.join(usable, "url", "left").join(attempts, "url", "left")
            .select("url", "source_rank", "page", "page_id", F.coalesce("attempts", F.lit(0)).alias("attempts")))
