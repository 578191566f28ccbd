"""The dataset reports. Each takes the tables it needs and returns the table
behind one printout or figure of the analysis.

Inputs are the built tables (or the DataFrames that compute them): ``cve``
(flatten_records), ``links`` (commit_links), ``files`` (patch_files),
``hunks`` (patch_hunks), ``corpus`` (corpus_ids). Aggregations are partial
(map-side) first, so hot keys such as one very large project are combined
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchlake import schemas
from patchlake.functions import urls, words
from patchlake.operators import stats
from patchlake.plans.workspace import stored

# Column counts of the four tables, reported by the dataset summary.
TABLE_COLUMNS = {
    "cve": len(schemas.CVE_COLUMNS),
    "repository": len(schemas.LINK_COLUMNS),
    "patch": len(schemas.FILE_COLUMNS),
    "hunk": len(schemas.HUNK_COLUMNS),
}


def _year(col: str):
    """Text between the first and second '-' of an ID, null when there is no second part."""
    return F.get(F.split(F.col(col), "-", -1), 1)


def _count_distinct_with_null(col):
    """Distinct values of a column, a null counting as one value."""
    return F.count_distinct(col) + F.max(F.col(col).isNull().cast("int"))


def dataset_summary(cve: DataFrame, links: DataFrame, files: DataFrame, hunks: DataFrame) -> DataFrame:
    """Rows and columns per table, distinct projects and distinct weakness lists."""
    c = cve.agg(
        F.count(F.lit(1)).alias("cve_rows"),
        F.coalesce(_count_distinct_with_null("problemTypes"), F.lit(0)).alias("cwe_lists"),
    )
    link_stats = links.agg(F.count(F.lit(1)).alias("repository_rows"), F.count_distinct("repo").alias("projects"))
    f = files.agg(F.count(F.lit(1)).alias("patch_rows"))
    h = hunks.agg(F.count(F.lit(1)).alias("hunk_rows"))
    one = stats.attach(stats.attach(stats.attach(c, link_stats), f), h).select(
        "cve_rows",
        "cwe_lists",
        "repository_rows",
        "projects",
        "patch_rows",
        "hunk_rows",
        *[F.lit(n).cast("long").alias(f"{t}_columns") for t, n in TABLE_COLUMNS.items()],
    )
    names = [
        "cve_rows",
        "repository_rows",
        "patch_rows",
        "hunk_rows",
        "cve_columns",
        "repository_columns",
        "patch_columns",
        "hunk_columns",
        "projects",
        "cwe_lists",
    ]
    return one.select(*[F.col(n).cast("long") for n in names]).unpivot([], names, "metric", "value")


def approx_dataset_summary(cve: DataFrame, links: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct counts (HyperLogLog++) of projects, weakness lists,
    commit URLs and commits; relative standard deviation ``rsd``."""
    lists = cve.agg(
        F.approx_count_distinct(F.coalesce(F.to_json("problemTypes"), F.lit("<null>")), rsd).alias("cwe_lists")
    )
    commits = F.when(F.col("hash").isNotNull(), F.to_json(F.struct("repo", "hash")))
    l = links.agg(
        F.approx_count_distinct("repo", rsd).alias("projects"),
        F.approx_count_distinct("references", rsd).alias("commit_urls"),
        F.approx_count_distinct(commits, rsd).alias("commits"),
    )
    one = stats.attach(l, lists).select("projects", "cwe_lists", "commit_urls", "commits")
    names = ["projects", "cwe_lists", "commit_urls", "commits"]
    return one.select(*[F.col(n).cast("long") for n in names]).unpivot([], names, "metric", "value")


def top_weaknesses(cve: DataFrame, k: int = 10) -> DataFrame:
    """Most frequent weakness lists; a record with two IDs counts once, under the pair."""
    counts = cve.groupBy(F.array_join("problemTypes", ",").alias("cwe_list")).agg(F.count(F.lit(1)).alias("records"))
    return stats.top_k(counts, "cwe_list", "records", k)


def top_cwe_ids(cve: DataFrame, k: int = 10) -> DataFrame:
    """Weakness IDs by the number of records citing them, each ID on its own."""
    ids = cve.select(F.explode(F.array_distinct("problemTypes")).alias("cwe_id"))
    counts = ids.groupBy("cwe_id").agg(F.count(F.lit(1)).alias("records"))
    return stats.top_k(counts, "cwe_id", "records", k)


def top_languages(files: DataFrame, k: int = 10) -> DataFrame:
    counts = files.groupBy("programming_language").agg(F.count(F.lit(1)).alias("files"))
    return stats.top_k(counts, "programming_language", "files", k)


def language_share(hunks: DataFrame, k: int = 10) -> DataFrame:
    counts = hunks.groupBy("programming_language").agg(F.count(F.lit(1)).alias("hunks"))
    return stats.with_share(stats.top_k(counts, "programming_language", "hunks", k), "hunks")


def top_projects(links: DataFrame, k: int = 10) -> DataFrame:
    """Repositories by link rows, labelled by short name, with their share of the top k."""
    counts = links.groupBy("repo").agg(F.count(F.lit(1)).alias("links"))
    top = stats.top_k(counts, "repo", "links", k).select("repo", urls.short_name(F.col("repo")).alias("label"), "links")
    return stats.with_share(top, "links")


def coverage(corpus: DataFrame, cve: DataFrame) -> DataFrame:
    """Stored records as a count and a percentage of the corpus."""
    total = corpus.agg(F.count(F.lit(1)).alias("total"))
    stored = cve.agg(F.count(F.lit(1)).alias("stored"))
    return stats.attach(total, stored).select(
        "total",
        "stored",
        F.when(F.col("total") > 0, F.col("stored") * F.lit(100.0) / F.col("total")).alias("percent"),
    )


def yearly_coverage(corpus: DataFrame, cve: DataFrame) -> DataFrame:
    """Corpus and stored records per year of the ID, zero-filled, sorted by year."""
    t = corpus.select(_year("cveId").alias("year")).filter("year is not null").groupBy("year").agg(
        F.count(F.lit(1)).alias("total")
    )
    s = cve.select(_year("cveId").alias("year")).filter("year is not null").groupBy("year").agg(
        F.count(F.lit(1)).alias("stored")
    )
    return (
        t.join(s, "year", "full_outer")
        .select("year", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("stored", F.lit(0)).alias("stored"))
        .orderBy("year")
    )


def yearly_trend(yearly: DataFrame) -> DataFrame:
    """Least-squares line of total on the year's position in the sorted year list.

    The position window has no partition key: it runs over the yearly table,
    which has one row per distinct year.
    """
    ranked = yearly.select(
        "year", (F.row_number().over(Window.orderBy("year")) - 1).cast("int").alias("position"), "total"
    )
    fit = stats.least_squares(ranked, "total", "position")
    return stats.attach(ranked, fit).select(
        "year",
        "position",
        "total",
        (F.col("intercept") + F.col("slope") * F.col("position")).alias("fitted"),
        "slope",
        "intercept",
    )


def yearly_trend_by_year(yearly: DataFrame) -> DataFrame:
    """Lines of total and of stored on the year as a number (years of digits only)."""
    pts = yearly.filter(F.col("year").rlike(r"^[0-9]+$")).withColumn("x", F.col("year").try_cast("double"))
    fits = stats.attach(stats.least_squares(pts, "total", "x", "t_"), stats.least_squares(pts, "stored", "x", "s_"))
    return stats.attach(pts, fits).select(
        "year",
        "total",
        "stored",
        (F.col("t_intercept") + F.col("t_slope") * F.col("x")).alias("total_fitted"),
        (F.col("s_intercept") + F.col("s_slope") * F.col("x")).alias("stored_fitted"),
        F.col("t_slope").alias("total_slope"),
        F.col("s_slope").alias("stored_slope"),
    )


def yearly_fix_links(links: DataFrame) -> DataFrame:
    """Per year of the record ID: records with links, link rows, distinct commits."""
    return (
        links.withColumn("year", _year("cveId"))
        .filter("year is not null")
        .groupBy("year")
        .agg(
            F.count_distinct("cveId").alias("records"),
            F.count(F.lit(1)).alias("links"),
            F.count_distinct(F.struct("repo", "hash")).alias("commits"),
        )
    )


def link_hosts(classified: DataFrame) -> DataFrame:
    """References, commit links, commits and records per forge type (null is a type).

    Link rows are marked in place (the first row per (cveId, hash)), so one
    aggregation serves all four counts.
    """
    w = Window.partitionBy("cveId", "hash").orderBy("ref_pos")
    marked = classified.withColumn(
        "is_link", F.col("hash").isNotNull() & (F.row_number().over(w) == 1)
    )
    return marked.groupBy("vcs").agg(
        F.count(F.lit(1)).alias("refs"),
        F.count_if("is_link").alias("links"),
        F.count_distinct(F.when(F.col("is_link"), F.struct("repo", "hash"))).alias("commits"),
        F.count_distinct(F.when(F.col("is_link"), F.col("cveId"))).alias("records"),
    )


def shared_commits(links: DataFrame) -> DataFrame:
    """Commits cited by at least two records, with those records sorted."""
    pairs = links.select("repo", "hash", "cveId").distinct()
    return (
        pairs.groupBy("repo", "hash")
        .agg(F.count(F.lit(1)).alias("records"), F.array_sort(F.collect_list("cveId")).alias("cve_ids"))
        .filter(F.col("records") >= 2)
    )


def severity_distribution(wide: DataFrame) -> DataFrame:
    return wide.groupBy(F.col("cvssV3_1_baseSeverity").alias("severity")).agg(
        F.count(F.lit(1)).alias("records"), F.avg("cvssV3_1_baseScore").alias("mean_score")
    )


def records_per_assigner(assigned: DataFrame) -> DataFrame:
    return assigned.groupBy("assigner").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("qualifying").alias("qualifying"),
        (F.count_if("qualifying") * F.lit(100.0) / F.count(F.lit(1))).alias("percent"),
    )


def changed_lines_by_language(hunks: DataFrame) -> DataFrame:
    return hunks.groupBy("programming_language").agg(
        F.count_distinct("file_id").alias("files"),
        F.count(F.lit(1)).alias("hunks"),
        F.sum(F.size("added_lines")).cast("long").alias("added"),
        F.sum(F.size("removed_lines")).cast("long").alias("removed"),
    )


def _hunk_sizes_per_file(hunks: DataFrame) -> DataFrame:
    return hunks.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("hunks"),
        F.sum(F.size("added_lines")).cast("long").alias("added"),
        F.sum(F.size("removed_lines")).cast("long").alias("removed"),
    )


def commit_sizes(files: DataFrame, hunks: DataFrame) -> DataFrame:
    """Per parsed URL: files, hunks, added and removed lines (0 when none)."""
    per_file = files.select("url", "file_id").join(_hunk_sizes_per_file(hunks), "file_id", "left")
    return per_file.groupBy("url").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("hunks"), F.lit(0)).cast("long").alias("hunks"),
        F.coalesce(F.sum("added"), F.lit(0)).cast("long").alias("added"),
        F.coalesce(F.sum("removed"), F.lit(0)).cast("long").alias("removed"),
    )


def largest_commits(files: DataFrame, hunks: DataFrame, k: int = 10) -> DataFrame:
    sizes = commit_sizes(files, hunks)
    return sizes.orderBy((F.col("added") + F.col("removed")).desc(), F.col("url").asc()).limit(k)


def record_fix_sizes(links: DataFrame, files: DataFrame, hunks: DataFrame) -> DataFrame:
    """Per linked record: links, parsed URLs, and the files, hunks and lines of those."""
    sizes = commit_sizes(files, hunks).withColumnRenamed("url", "references")
    per_link = links.select("cveId", "references").join(sizes, "references", "left")
    return per_link.groupBy("cveId").agg(
        F.count(F.lit(1)).alias("links"),
        F.count_distinct(F.when(F.col("files").isNotNull(), F.col("references"))).alias("parsed"),
        F.coalesce(F.sum("files"), F.lit(0)).cast("long").alias("files"),
        F.coalesce(F.sum("hunks"), F.lit(0)).cast("long").alias("hunks"),
        F.coalesce(F.sum("added"), F.lit(0)).cast("long").alias("added"),
        F.coalesce(F.sum("removed"), F.lit(0)).cast("long").alias("removed"),
    )


def project_fetch_status(links: DataFrame, landed: DataFrame, rejects: DataFrame, files: DataFrame, hunks: DataFrame) -> DataFrame:
    """Per repository: linked URLs, how many landed, parsed, and their files and hunks."""
    url_repo = links.select(F.col("references").alias("url"), "repo").distinct()
    got = landed.select("url").distinct().withColumn("is_landed", F.lit(True))
    bad = rejects.select("url").withColumn("is_rejected", F.lit(True))
    sizes = commit_sizes(files, hunks).select("url", "files", "hunks")
    j = url_repo.join(got, "url", "left").join(bad, "url", "left").join(sizes, "url", "left")
    landed_flag = F.coalesce("is_landed", F.lit(False))
    parsed_flag = landed_flag & ~F.coalesce("is_rejected", F.lit(False))
    return j.groupBy("repo").agg(
        F.count(F.lit(1)).alias("urls"),
        F.count_if(landed_flag).alias("landed"),
        F.count_if(parsed_flag).alias("parsed"),
        F.coalesce(F.sum("files"), F.lit(0)).cast("long").alias("files"),
        F.coalesce(F.sum("hunks"), F.lit(0)).cast("long").alias("hunks"),
    )


def weakness_languages(cve: DataFrame, links: DataFrame, files: DataFrame) -> DataFrame:
    """Changed files and records per weakness ID and language."""
    f = files.select(F.col("url").alias("references"), "file_id", "programming_language")
    lf = links.select("cveId", "references").join(f, "references")
    cwe = cve.select("cveId", F.explode_outer(F.array_distinct("problemTypes")).alias("cwe_id"))
    return (
        lf.join(cwe, "cveId")
        .groupBy("cwe_id", "programming_language")
        .agg(F.count_distinct("file_id").alias("files"), F.count_distinct("cveId").alias("records"))
    )


def project_languages(links: DataFrame, files: DataFrame) -> DataFrame:
    url_repo = links.select(F.col("references").alias("url"), "repo").distinct()
    return (
        files.select("url", "file_id", "programming_language")
        .join(url_repo, "url")
        .groupBy("repo", "programming_language")
        .agg(F.count_distinct("file_id").alias("files"), F.count_distinct("url").alias("commits"))
    )


def fix_pairs(hunks: DataFrame, languages=("C",)) -> DataFrame:
    return hunks.filter(F.col("programming_language").isin(*languages)).select(
        "file_id", "hunk_pos", "code_before", "code_after"
    )


def hunk_length_inliers(hunks: DataFrame, approx: bool = False) -> DataFrame:
    rows = stored(hunks.select("file_id", "hunk_pos", "hunk_length"), "hunk-lengths")
    return stats.iqr_inliers(rows, "hunk_length", approx)


def length_histogram(inliers: DataFrame, bins: int = 100) -> DataFrame:
    return stats.equal_width_histogram(inliers, "hunk_length", bins, "hunks")


RATIO_BINS = 50


def _ratio_histogram(pairs: DataFrame) -> DataFrame:
    """Histogram of added/removed word length ratios over [0, 2] in 50 bins.

    ``pairs`` has columns r (removed length) and a (added length). The bin is
    floor(25 a / r) in integers; a == 2r goes to the last bin, a > 2r is dropped.
    """
    spark = pairs.sparkSession
    binned = pairs.filter(F.col("a") <= 2 * F.col("r")).select(
        F.least(F.lit(RATIO_BINS - 1), F.floor(F.col("a") * 25 / F.col("r"))).cast("int").alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("pairs"))
    grid = spark.range(RATIO_BINS).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.col("bin") / F.lit(25.0)).alias("lower"),
        ((F.col("bin") + 1) / F.lit(25.0)).alias("upper"),
        F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"),
    )


def _word_pairs(lengths: DataFrame) -> DataFrame:
    """``(r, a)``: the i-th entries of the arrays r and a, as far as both go."""
    n = F.least(F.size("r"), F.size("a"))
    zipped = lengths.select(
        F.explode(F.arrays_zip(F.slice("r", 1, n).alias("r"), F.slice("a", 1, n).alias("a"))).alias("p")
    )
    return zipped.select("p.r", "p.a")


def word_length_ratio(hunks: DataFrame) -> DataFrame:
    """Pairs removed and added words by position within each hunk."""
    lens = hunks.select(
        words.word_lengths(F.col("removed_lines")).alias("r"), words.word_lengths(F.col("added_lines")).alias("a")
    )
    return _ratio_histogram(_word_pairs(lens))


def _word_blocks(lengths: DataFrame, side: str, block_words: int, bucket_chars: int) -> DataFrame:
    """``(block, <side>)``: the word lengths of one side in the corpus-wide list, cut into blocks.

    The list is ordered by (file_id, hunk_pos, position in hunk); each block but
    the last holds ``block_words`` lengths. Where a hunk starts is summed per
    bucket of file_id prefixes (file_id is a hex digest, so the prefixes are
    uniform and ordered): bucket totals are summed over the small bucket table,
    and each hunk adds its offset within its bucket. A hunk's words then travel
    together, as one piece for each block that they reach into.
    """
    words_of = lengths.select(
        "file_id", "hunk_pos", F.col(side).alias("lens"), F.size(side).cast("long").alias("n")
    ).withColumn("bucket", F.substring("file_id", 1, bucket_chars))
    per_bucket = words_of.groupBy("bucket").agg(F.sum("n").alias("bn"))
    bucket_start = per_bucket.select(
        "bucket", (F.sum("bn").over(Window.orderBy("bucket")) - F.col("bn")).alias("b0")
    )
    w = Window.partitionBy("bucket").orderBy("file_id", "hunk_pos")
    within = words_of.withColumn("h0", F.sum("n").over(w) - F.col("n")).filter("n > 0")
    placed = within.join(bucket_start, "bucket").select("lens", "n", (F.col("b0") + F.col("h0")).alias("start"))

    def piece(block: Column) -> Column:
        begin = F.greatest(F.col("start"), block * block_words)
        end = F.least(F.col("start") + F.col("n"), (block + 1) * block_words)
        lens = F.slice("lens", (begin - F.col("start") + 1).cast("int"), (end - begin).cast("int"))
        return F.struct(block.alias("block"), begin.alias("begin"), lens.alias("lens"))

    first = F.floor(F.col("start") / block_words)
    last = F.floor((F.col("start") + F.col("n") - 1) / block_words)
    pieces = placed.select(F.inline(F.transform(F.sequence(first, last), piece)))
    ordered = F.array_sort(F.collect_list(F.struct("begin", "lens")))
    return pieces.groupBy("block").agg(F.flatten(F.transform(ordered, lambda p: p["lens"])).alias(side))


def word_length_ratio_corpus(hunks: DataFrame, block_words: int = 4096, bucket_chars: int = 3) -> DataFrame:
    """The ratio histogram with the i-th removed word of the whole corpus paired
    with its i-th added word, whatever hunks they come from.

    Both lists are cut into blocks of equal positions, which are joined whole.
    """
    lengths = stored(
        hunks.select(
            "file_id",
            "hunk_pos",
            words.word_lengths(F.col("removed_lines")).alias("r"),
            words.word_lengths(F.col("added_lines")).alias("a"),
        ),
        "word-lengths",
    )
    removed = _word_blocks(lengths, "r", block_words, bucket_chars)
    return _ratio_histogram(_word_pairs(removed.join(_word_blocks(lengths, "a", block_words, bucket_chars), "block")))


def _side_counts(hunks: DataFrame) -> DataFrame:
    counts = hunks.select(
        words.word_count(F.col("removed_lines")).cast("long").alias("removed_lines"),
        words.word_count(F.col("added_lines")).cast("long").alias("added_lines"),
    )
    return counts.unpivot([], ["removed_lines", "added_lines"], "side", "n")


def word_count_summary(hunks: DataFrame, q: float = 0.95, approx: bool = False) -> DataFrame:
    """Per side, the words-per-hunk distribution after dropping counts above its q quantile."""
    counts = stored(_side_counts(hunks), "word-counts")
    if approx:
        t_agg = F.percentile_approx("n", F.lit(q), 10000).cast("double")
    else:
        t_agg = F.percentile("n", F.lit(q))
    thresholds = counts.groupBy("side").agg(t_agg.alias("t"))
    # Two rows, one per side.
    kept = counts.join(F.broadcast(thresholds), "side").filter(F.col("n") <= F.col("t"))
    arr = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    qs = F.percentile_approx("n", arr, 10000).cast("array<double>") if approx else F.percentile("n", arr)
    summary = kept.groupBy("side").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("n").alias("mean"),
        F.stddev_samp("n").alias("std"),
        F.min("n").alias("min"),
        qs.alias("q"),
        F.max("n").alias("max"),
    )
    return summary.select(
        "side",
        "count",
        "mean",
        "std",
        "min",
        F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"),
        "max",
    )
