"""Incremental merges into stored tables, and record change history.

Each merge stores its tables in an `output` folder and swaps them in with an atomic commit, so an interrupted merge
leaves the previous state readable. Merges are idempotent: rerunning a job on the same input changes nothing.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    every,
    explode,
    floor,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from drugweave import model
from drugweave.functions.columns import utc_date
from drugweave.operators.matching import tag_drugs
from drugweave.operators.skew import MAX_BROADCAST_ROWS, with_row_number
from drugweave.plans.cleaning import clean_documents, curated_documents, curated_drugs
from drugweave.plans.graph import (
    derive_document_mentions,
    derive_journal_mentions,
    number_links,
    assert_valid_links,
    sound_links,
)
from drugweave.plans.mentions import aggregate_mentions_by_journal
from drugweave.sources.folders import Manifest, ensure_checkpoint_dir, make_scratch_path
from drugweave.sources.graphs import StoredGraph, read_graph

# New nodes are assigned ids in this order of node types.
NODE_ORDER = [
    model.DRUG_NODE,
    model.JOURNAL_NODE,
    model.PUBLICATION_NODE,
    model.TRIAL_NODE,
]

# Default retention cutoff: documents dated on or after this day are retained.
RETENTION_START_DATE = dt.date(2014, 1, 1)

# Ids with more rows than this are treated as hot keys, and their history is computed in chunks of this size.
HISTORY_CHUNK_ROWS = 500_000


def merge_publication_batches(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the raw publications into a stored table, keeping the first record for each title.

    Rows are merged in one batch per UTC year of `fetched_at`, oldest first, then a final batch where it is null.
    Subsequent runs merge only the rows appended to each batch since the previous run.
    """
    output = output or make_scratch_path(spark, "publications")
    raw_publications = spark.read.schema(model.RAW_PUBLICATIONS_SCHEMA).parquet(
        f"{folder}/raw_publications.parquet"
    )

    fetched_at = col("fetched_at")
    year_bounds = (
        raw_publications.filter(fetched_at.isNotNull())
        .groupBy(F.year(utc_date(fetched_at)))
        .agg(F.min(unix_micros(fetched_at)), F.max(unix_micros(fetched_at)))
    )
    for year, earliest, latest in sorted(year_bounds.collect()):
        # Unlike a filter on the year, a range predicate is pushed down to the Parquet scan.
        in_year = fetched_at.between(
            timestamp_micros(lit(earliest)), timestamp_micros(lit(latest))
        )
        merge_batch(raw_publications.filter(in_year), str(year), output)
    merge_batch(raw_publications.filter(fetched_at.isNull()), "undated", output)
    return deduplicate_by_title(
        spark.read.parquet(*Manifest(spark, output).folders["publications"])
    )


def merge_batch(raw_publications: DataFrame, name: str, output: str) -> bool:
    """Merge the new rows of batch `name` and return whether there were any.

    Each batch is recorded with a high-water mark (its highest `row_no`) and a fingerprint of its rows. When a batch is
    replayed, only rows above the mark are new. If the other rows differ from those already merged, `ValueError` is
    raised and nothing is written.

    The table is merge-on-read: batches are appended, and readers combine them with `deduplicate_by_title`.
    """
    spark = raw_publications.sparkSession
    manifest = Manifest(spark, output)
    applied_batches = manifest.facts.get("applied_batches", {})

    is_new = (
        col("row_no") > applied_batches[name]["last_row_no"]
        if name in applied_batches
        else lit(True)
    )
    row_hash = xxhash64("row_no", "id", "title", "date", "journal", "fetched_at").cast(
        "decimal(38, 0)"
    )
    n_new, last_row_no, fingerprint, applied_rows_fingerprint = raw_publications.agg(
        count_if(is_new),
        F.max("row_no"),
        F.sum(row_hash),
        F.sum(when(~is_new, row_hash)),
    ).first()
    if (
        name in applied_batches
        and str(applied_rows_fingerprint) != applied_batches[name]["fingerprint"]
    ):
        raise ValueError(
            f"The batch '{name}' has changed since it was merged into {output}"
        )
    if not n_new and "publications" in manifest.folders:
        return False

    batch = clean_documents(
        raw_publications.filter(is_new), model.PUBLICATION
    ).withColumns(
        {
            "n_copies": lit(1),
            "last_fetched_at": col("fetched_at"),
        }
    )
    deduplicate_by_title(batch).write.parquet(
        manifest.new_folder("publications", append=True)
    )
    if to_compact := manifest.take_full_tiers("publications"):
        deduplicate_by_title(spark.read.parquet(*to_compact)).write.parquet(
            manifest.new_folder("publications", append=True)
        )
    if n_new:
        applied_batches[name] = {
            "last_row_no": last_row_no,
            "fingerprint": str(fingerprint),
        }
    manifest.commit(applied_batches=applied_batches)
    return n_new > 0


def deduplicate_by_title(publications: DataFrame) -> DataFrame:
    """Deduplicate publications by title, keeping the lowest `row_no` regardless of batch order."""
    return (
        publications.groupBy("title")
        .agg(
            *(
                min_by(column, "row_no").alias(column)
                for column in ("row_no", "base_id", "date", "journal")
            ),
            F.sum("n_copies").alias("n_copies"),
            F.max("last_fetched_at").alias("last_fetched_at"),
        )
        .select(
            "row_no",
            "base_id",
            "title",
            "date",
            "journal",
            "n_copies",
            "last_fetched_at",
        )
    )


def publication_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each publication id, so that corrections can be traced.

    A version is a run of consecutive fetches with the same cleaned title, date and journal. It is valid until the next
    version starts, and the latest has a null `valid_to`. Rows without an id or a fetch time are excluded.
    """
    ensure_checkpoint_dir(spark)
    output = output or make_scratch_path(spark, "history")
    raw_publications = spark.read.schema(model.RAW_PUBLICATIONS_SCHEMA).parquet(
        f"{folder}/raw_publications.parquet"
    )
    fetches = (
        clean_documents(raw_publications, model.PUBLICATION)
        .dropna(subset=["base_id", "fetched_at"])
        .select(
            "base_id",
            "fetched_at",
            "row_no",
            struct("title", "date", "journal").alias("fields"),
        )
    )

    hot_ids = (
        fetches.groupBy(xxhash64("base_id").alias("hot"))
        .count()
        .filter(col("count") > HISTORY_CHUNK_ROWS)
    )
    hot_ids = hot_ids.checkpoint()
    n_hot = hot_ids.count()
    if n_hot <= MAX_BROADCAST_ROWS:
        hot_ids = broadcast(hot_ids)
    is_hot = xxhash64("base_id") == col("hot")
    versions = _build_versions(fetches.join(hot_ids, is_hot, "left_anti"), ["base_id"])

    if n_hot:
        # To avoid skew, version hot ids per chunk, then merge across chunks with a window over one row per chunk.
        numbered = with_row_number(
            fetches.join(hot_ids, is_hot, "left_semi"),
            ["base_id", "fetched_at", "row_no"],
        )
        chunked = numbered.withColumn(
            "chunk", floor(col("position") / HISTORY_CHUNK_ROWS)
        )
        chunk_versions = _build_versions(chunked, ["base_id", "chunk"]).checkpoint()
        chunk_window = Window.partitionBy("base_id").orderBy("chunk")
        chunk_offsets = (
            chunk_versions.groupBy("base_id", "chunk")
            .agg(
                count("*").alias("n_pieces"),
                F.min("valid_from").alias("starts_at"),
                min_by("fields", "version").alias("opening"),
                max_by("fields", "version").alias("closing"),
            )
            .withColumn(
                "carried_on",
                lag("closing")
                .over(chunk_window)
                .eqNullSafe(col("opening"))
                .cast("int"),
            )
            .select(
                "base_id",
                "chunk",
                (
                    F.sum(col("n_pieces") - col("carried_on")).over(chunk_window)
                    - col("n_pieces")
                ).alias("n_before"),
                lead("starts_at").over(chunk_window).alias("ends_at"),
            )
        )
        versions = versions.unionByName(
            chunk_versions.join(chunk_offsets, ["base_id", "chunk"])
            .groupBy("base_id", (col("n_before") + col("version")).alias("version"))
            .agg(
                *(
                    min_by(column, "chunk").alias(column)
                    for column in ("fields", "first_row_no", "valid_from")
                ),
                F.sum("n_rows").alias("n_rows"),
                max_by(coalesce("valid_to", "ends_at"), "chunk").alias("valid_to"),
            )
        )

    history = versions.select(
        "base_id",
        "version",
        "fields.*",
        "first_row_no",
        "n_rows",
        "valid_from",
        "valid_to",
    )
    history.write.parquet(output)
    return spark.read.parquet(output)


def _build_versions(fetches: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Collapse consecutive fetches with equal `fields` into versions, numbered from 1 within each partition.

    All windows share one shuffle and sort.
    """
    fetch_window = Window.partitionBy(partition_cols).orderBy("fetched_at", "row_no")
    unbounded_window = fetch_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_starts = fetches.withColumns(
        {
            "is_change": ~lag("fields").over(fetch_window).eqNullSafe(col("fields")),
            "n_from_here": count("*").over(unbounded_window)
            - row_number().over(fetch_window)
            + 1,
        }
    ).filter(col("is_change"))
    return version_starts.select(
        *partition_cols,
        row_number().over(fetch_window).cast("bigint").alias("version"),
        "fields",
        col("row_no").alias("first_row_no"),
        (col("n_from_here") - lead("n_from_here", 1, 0).over(fetch_window)).alias(
            "n_rows"
        ),
        col("fetched_at").alias("valid_from"),
        lead("fetched_at").over(fetch_window).alias("valid_to"),
    )


def merge_drug_list(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert `raw_drugs_next` into the stored drug list, initialized from `raw_drugs`, and return each drug's status.

    Ids are stable: a removed drug is soft-deleted (marked as withdrawn) and keeps its id if it is added again.
    """
    ensure_checkpoint_dir(spark)
    manifest = Manifest(spark, output or make_scratch_path(spark, "drug-list"))
    if "drugs" not in manifest.folders:
        raw_drugs = spark.read.schema(model.RAW_DRUGS_SCHEMA).parquet(
            f"{folder}/raw_drugs.parquet"
        )
        (
            with_row_number(curated_drugs(raw_drugs), ["row_no"], "drug_id")
            .select("name", "drug_id", "atccode", lit(False).alias("withdrawn"))
            .write.parquet(manifest.new_folder("drugs"))
        )
        manifest.commit()
    stored_drugs = spark.read.parquet(*manifest.folders["drugs"])
    raw_drugs_next = spark.read.schema(model.RAW_DRUGS_SCHEMA).parquet(
        f"{folder}/raw_drugs_next.parquet"
    )

    is_withdrawn = col("row_no").isNull()
    is_existing = col("drug_id").isNotNull()
    status = (
        when(is_withdrawn, "withdrawn")
        .when(~is_existing | col("was_withdrawn"), "added")
        .when(col("atccode").eqNullSafe(col("old_atccode")), "unchanged")
        .otherwise("recoded")
    )
    merged = (
        stored_drugs.withColumnsRenamed(
            {"atccode": "old_atccode", "withdrawn": "was_withdrawn"}
        )
        .join(curated_drugs(raw_drugs_next), "name", "full")
        .withColumns({"status": status, "withdrawn": is_withdrawn})
        .withColumn(
            "atccode", when(is_withdrawn, col("old_atccode")).otherwise(col("atccode"))
        )
        .checkpoint()
    )

    is_changed = (col("status") == "recoded") | ~col("withdrawn").eqNullSafe(
        col("was_withdrawn")
    )
    next_id, has_changes = merged.agg(
        coalesce(F.max("drug_id") + 1, lit(0)), bool_or(is_changed)
    ).first()
    if has_changes:
        new_drugs = with_row_number(
            merged.filter(~is_existing), ["row_no"], "drug_id", next_id
        )
        merged = merged.filter(is_existing).unionByName(new_drugs)
        merged.select("name", "drug_id", "atccode", "withdrawn").write.parquet(
            manifest.new_folder("drugs")
        )
        manifest.commit()
    return merged.select("name", "drug_id", "status", "atccode", "old_atccode")


def backfill_mentions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Sync the stored mentions, initialized from `raw_drugs`, with `raw_drugs_next`.

    Returns the added and removed mentions. Titles are searched only for the added drug names, and stored rows are
    rewritten only if a name was removed.
    """
    ensure_checkpoint_dir(spark)
    manifest = Manifest(spark, output or make_scratch_path(spark, "mentions"))
    raw_drugs_next = spark.read.schema(model.RAW_DRUGS_SCHEMA).parquet(
        f"{folder}/raw_drugs_next.parquet"
    )
    raw_publications = spark.read.schema(model.RAW_PUBLICATIONS_SCHEMA).parquet(
        f"{folder}/raw_publications.parquet"
    )
    raw_trials = spark.read.schema(model.RAW_TRIALS_SCHEMA).parquet(
        f"{folder}/raw_trials.parquet"
    )
    documents = curated_documents(raw_publications, raw_trials).drop("base_id")
    mention_columns = [
        explode("drugs").alias("drug"),
        "source",
        "row_no",
        "date",
        "journal",
    ]

    if "mentions" not in manifest.folders:
        raw_drugs = spark.read.schema(model.RAW_DRUGS_SCHEMA).parquet(
            f"{folder}/raw_drugs.parquet"
        )
        initial_names = curated_drugs(raw_drugs).select("name")
        documents = documents.checkpoint()
        tag_drugs(documents, initial_names).select(mention_columns).write.parquet(
            manifest.new_folder("mentions")
        )
        initial_mentions = spark.read.parquet(*manifest.folders["mentions"])
        aggregate_mentions_by_journal(initial_mentions).write.parquet(
            manifest.new_folder("journal_mentions")
        )
        initial_names.write.parquet(manifest.new_folder("matched_names"))
        manifest.commit()

    names = curated_drugs(raw_drugs_next).select("name").checkpoint()
    matched_names = spark.read.parquet(*manifest.folders["matched_names"])
    new_names = names.join(matched_names, "name", "left_anti")
    removed_drugs = (
        matched_names.join(names, "name", "left_anti")
        .withColumnRenamed("name", "drug")
        .checkpoint()
    )
    added = tag_drugs(documents, new_names).select(mention_columns).checkpoint()
    removed = spark.read.parquet(*manifest.folders["mentions"]).join(
        removed_drugs, "drug", "left_semi"
    )

    append_only = removed_drugs.isEmpty()
    if not (append_only and new_names.isEmpty()):
        for table, df in {
            "mentions": added,
            "journal_mentions": aggregate_mentions_by_journal(added),
        }.items():
            if not append_only:
                df = (
                    spark.read.parquet(*manifest.folders[table])
                    .join(removed_drugs, "drug", "left_anti")
                    .unionByName(df)
                )
            df.write.parquet(manifest.new_folder(table, append=append_only))
        names.write.parquet(manifest.new_folder("matched_names"))
        manifest.commit()

    changes = added.withColumn("change", lit("add")).unionByName(
        removed.withColumn("change", lit("remove"))
    )
    return changes.select("drug", "source", "row_no", "change", "date", "journal")


def merge_graph_nodes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the curated records into the graph at `output`, initialized from the saved graph. Node ids are stable.

    Records are matched to nodes by type and name or title, and unmatched records are appended as new nodes. Returns all
    nodes with a `status`. The manifest's `first_unlinked_id` is the lowest node id still pending `merge_graph_links`.
    """
    ensure_checkpoint_dir(spark)
    graph = StoredGraph(spark, output or make_scratch_path(spark, "graph"))
    manifest = graph.manifest
    if "nodes" not in manifest.folders:
        saved_graph = StoredGraph(spark, folder)
        n_nodes, next_id = saved_graph.nodes.agg(
            count("*"), coalesce(F.max("id") + 1, lit(0))
        ).first()
        graph.write_nodes(saved_graph.nodes, n_nodes)
        manifest.commit(id_state=saved_graph.manifest.facts.get("id_state", next_id))
    stored_nodes = graph.table("nodes").select(model.NODE_COLUMNS)
    raw_drugs = spark.read.schema(model.RAW_DRUGS_SCHEMA).parquet(
        f"{folder}/raw_drugs.parquet"
    )
    raw_publications = spark.read.schema(model.RAW_PUBLICATIONS_SCHEMA).parquet(
        f"{folder}/raw_publications.parquet"
    )
    raw_trials = spark.read.schema(model.RAW_TRIALS_SCHEMA).parquet(
        f"{folder}/raw_trials.parquet"
    )

    document_type = when(col("source") == model.TRIAL, model.TRIAL_NODE).otherwise(
        model.PUBLICATION_NODE
    )
    documents = (
        curated_documents(raw_publications, raw_trials)
        .withColumn("type", document_type)
        .checkpoint()
    )
    journals = documents.select(
        col("journal").alias("name"), lit(model.JOURNAL_NODE).alias("type")
    ).dropna()
    drugs = curated_drugs(raw_drugs).withColumn("type", lit(model.DRUG_NODE))
    drugs_and_journals = drugs.unionByName(
        journals.distinct(), allowMissingColumns=True
    ).checkpoint()

    # Wrap the title or name in an array to make the equi-join null-safe.
    join_key = array(
        when(col("type").isin(model.DOCUMENT_NODES), col("title")).otherwise(
            col("name")
        )
    )
    existing_ids = stored_nodes.groupBy("type", join_key.alias("label")).agg(
        F.min("id").alias("id")
    )
    records = (
        drugs_and_journals.unionByName(documents, allowMissingColumns=True)
        .withColumn("label", join_key)
        .join(existing_ids, ["type", "label"], "left")
        .select(*model.NODE_COLUMNS, "journal", "row_no")
        .checkpoint()
    )

    first_id = manifest.facts["id_state"]
    sort_keys = [array_position(lit(NODE_ORDER), col("type")), "row_no", "name"]
    new_nodes = with_row_number(
        records.filter(col("id").isNull()), sort_keys, "id", first_id
    )
    n_new = new_nodes.count()
    if n_new:
        # New documents are stored with their journal name, which is used later to build their published link.
        graph.append_nodes(new_nodes)
        pending_id = manifest.facts.get("first_unlinked_id")
        manifest.commit(
            id_state=first_id + n_new,
            first_unlinked_id=first_id if pending_id is None else pending_id,
        )

    matched = records.filter(col("id").isNotNull()).select(
        "id", lit("matched").alias("status")
    )
    return (
        stored_nodes.join(matched, "id", "left")
        .fillna({"status": "saved"})
        .unionByName(new_nodes.select(*model.NODE_COLUMNS, lit("new").alias("status")))
    )


def merge_graph_links(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the curated records as nodes, then incrementally append their links to the graph.

    Nodes are committed before their links, so readers never see a dangling link, and the next run resumes one that was
    interrupted between the commits. New titles are searched for all drugs, existing titles only for the new drugs.
    """
    output = output or make_scratch_path(spark, "graph")
    merge_graph_nodes(spark, folder, output)
    graph = StoredGraph(spark, output)
    manifest = graph.manifest
    if not graph.is_laid_out:
        # Validate links against the saved nodes only: a dangling link could accidentally match a newly added node.
        graph.write_links(sound_links(*read_graph(spark, folder)).checkpoint())
        manifest.commit()
    nodes = graph.table("nodes")
    existing_links = graph.links
    first_link_no = existing_links.agg(coalesce(F.max("link_no") + 1, lit(0))).first()[
        0
    ]

    if manifest.facts.get("first_unlinked_id") is not None:
        is_new = col("id") >= manifest.facts["first_unlinked_id"]
        drugs = nodes.filter(col("type") == model.DRUG_NODE)
        documents = nodes.filter(col("type").isin(model.DOCUMENT_NODES))
        journals = (
            nodes.filter(col("type") == model.JOURNAL_NODE)
            .groupBy(col("name").alias("journal"))
            .agg(F.min("id").alias("node_a_id"))
            .checkpoint()
        )

        published_links = (
            documents.filter(is_new)
            .select(
                "journal",
                col("id").alias("node_b_id"),
                col("type").alias("node_b_type"),
                "date",
            )
            .join(journals, "journal")
            .select(
                lit(model.PUBLISHED_LINK).alias("type"),
                "node_a_id",
                "node_b_id",
                "node_b_type",
                "date",
            )
        )
        document_links = (
            published_links.unionByName(
                derive_document_mentions(drugs, documents.filter(is_new))
            )
            .unionByName(
                derive_document_mentions(
                    drugs.filter(is_new), documents.filter(~is_new)
                )
            )
            .checkpoint()
        )
        is_published = col("type") == model.PUBLISHED_LINK
        all_published_links = existing_links.unionByName(
            document_links, allowMissingColumns=True
        ).filter(is_published)
        journal_links = derive_journal_mentions(
            document_links.filter(~is_published), all_published_links
        )
        existing_journal_links = existing_links.filter(
            col("mention_type") == model.JOURNAL
        )
        journal_links = journal_links.join(
            existing_journal_links, ["node_a_id", "node_b_id"], "left_anti"
        )

        new_links = number_links(document_links, journal_links, first_link_no)
        assert_valid_links(nodes, new_links)
        graph.write_links(new_links, append=True)
        manifest.commit(first_unlinked_id=None)

    return graph.links.select(
        "node_a_id",
        "node_b_id",
        "type",
        "mention_type",
        "date",
        (col("link_no") >= first_link_no).alias("is_new"),
    )


def expire_graph_documents(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    before: dt.date = RETENTION_START_DATE,
) -> DataFrame:
    """Delete documents dated earlier than `before` from a graph, cascading to their links and journal mentions.

    The graph at `output`, which may be `folder` itself, is initialized from `folder`. A journal mention is deleted when
    all its supporting documents expire. Otherwise, if its lowest-id document expires, it takes the date of the
    lowest-id remaining one. Undated documents are retained, and node ids are never reused. Nodes merged into `output`
    whose links are still pending are treated like any other node. Returns the remaining links.
    """
    ensure_checkpoint_dir(spark)
    graph = StoredGraph(spark, output or make_scratch_path(spark, "graph"))
    link_source = graph if graph.is_laid_out else StoredGraph(spark, folder)
    node_source = graph if "nodes" in graph.manifest.folders else link_source
    nodes = (
        node_source.table("nodes")
        if "nodes" in node_source.manifest.folders
        else node_source.nodes
    )
    links = sound_links(link_source.nodes, link_source.links_by_end)

    is_before_cutoff = coalesce(col("date") < before, lit(False))
    is_expired = col("type").isin(model.DOCUMENT_NODES) & is_before_cutoff
    n_nodes, n_expired, max_id = nodes.agg(
        count("*"), count_if(is_expired), F.max("id")
    ).first()
    if graph.is_laid_out and not n_expired:
        return links.select(model.LINK_COLUMNS)

    # Links bucketed by document can be joined to each other, and to those documents, without a shuffle.
    if not link_source.is_laid_out:
        links = links.checkpoint()
    expired_ids = link_source.end_nodes.filter(is_expired).select(
        col("id").alias("node_b_id")
    )
    # A valid published link has the same date as its document.
    document_links = links.filter(col("node_b_type") != model.JOURNAL_NODE)
    published_links = links.filter(col("type") == model.PUBLISHED_LINK).select(
        col("node_a_id").alias("journal_id"), "node_b_id", "date"
    )
    remaining_id = when(~is_before_cutoff, col("node_b_id"))
    affected_journal_mentions = (
        document_links.filter(col("type") == model.MENTION_LINK)
        .select("node_a_id", "node_b_id")
        .join(published_links, "node_b_id")
        .groupBy("node_a_id", "journal_id")
        .agg(
            min_by(is_before_cutoff, "node_b_id").alias("loses_first"),
            every(is_before_cutoff).alias("loses_all"),
            min_by("date", remaining_id).alias("new_date"),
        )
        .filter(col("loses_first"))
        .withColumnRenamed("journal_id", "node_b_id")
    )
    journal_links = (
        links.filter(col("node_b_type") == model.JOURNAL_NODE)
        .join(affected_journal_mentions, ["node_a_id", "node_b_id"], "left")
        .filter(~col("loses_all").eqNullSafe(True))
        .withColumn(
            "date", when(col("loses_first"), col("new_date")).otherwise(col("date"))
        )
    )
    remaining = document_links.join(expired_ids, "node_b_id", "left_anti").unionByName(
        journal_links.select(links.columns)
    )
    remaining = remaining.checkpoint()

    graph.write_nodes(nodes.filter(~is_expired), n_nodes - n_expired)
    graph.write_links(remaining)
    graph.manifest.commit(
        id_state=node_source.manifest.facts.get(
            "id_state", 0 if max_id is None else max_id + 1
        ),
        first_unlinked_id=node_source.manifest.facts.get("first_unlinked_id"),
    )
    return graph.links.select(model.LINK_COLUMNS)
