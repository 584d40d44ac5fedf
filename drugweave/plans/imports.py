"""Import a JSON graph into the stored graph format that all graph jobs read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    count,
    isnull,
    lit,
    lower,
    posexplode,
    raise_error,
    struct,
    substring_index,
    when,
)

from drugweave import model
from drugweave.functions.columns import WHITE_SPACE
from drugweave.plans.graph import (
    JSON_LINK_SCHEMA,
    JSON_NODE_SCHEMA,
    NODE_FIELDS,
    link_violation_reason,
    assert_valid_links,
    sound_links,
)
from drugweave.sources.files import read_json_files
from drugweave.sources.folders import Manifest, ensure_checkpoint_dir
from drugweave.sources.graphs import StoredGraph
from drugweave.sources.json_text import Layout
from drugweave.sources.listing import CHUNK_BYTES

LINK_ENDPOINT_FIELDS = ("node_a.id", "node_a.type", "node_b.id", "node_b.type")
GRAPH_FILE_LAYOUT = Layout(
    (*model.NODE_COLUMNS, *LINK_ENDPOINT_FIELDS),
    arrays=("nodes", "links"),
    values=("id_state",),
)


def import_json_graph(
    spark: SparkSession, location: str, output: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Overwrite the graph at `output` with a JSON graph, preserving ids and order, and return `read_graph_elements`.

    `location` is the output of `export_nested_graph`, or one file `{"id_state": ..., "nodes": [...], "links": [...]}`.
    A single file is read in parallel, regardless of its size, formatting, key order or extra keys. Its links are
    numbered by their position in the file.

    Nothing is committed if the file is missing, truncated or not JSON, if node ids are missing or duplicated, or if a
    link is malformed according to its embedded nodes or the node list. Links are deduplicated by node pair, keeping
    the first.
    """
    ensure_checkpoint_dir(spark)
    manifest = Manifest(spark, location)
    if "json_links" in manifest.folders:
        nodes, links, id_state = _read_export(spark, manifest)
    else:
        nodes, links, id_state = _read_graph_file(spark, location, chunk_bytes)
    _validate_and_commit_graph(nodes, links, id_state, StoredGraph(spark, output))
    return read_graph_elements(spark, output)


def _read_export(
    spark: SparkSession, manifest: Manifest
) -> tuple[DataFrame, DataFrame, int]:
    options = {"mode": "FAILFAST", "lineSep": "\n"}
    nodes = spark.read.json(
        manifest.folders["json_nodes"],
        f"{JSON_NODE_SCHEMA}, position bigint",
        **options,
    )
    links = spark.read.json(
        manifest.folders["json_links"], f"link_no bigint, {JSON_LINK_SCHEMA}", **options
    )
    endpoint_cols = {
        field.replace(".", "_"): col(field) for field in LINK_ENDPOINT_FIELDS
    }
    return (
        nodes,
        links.withColumns(endpoint_cols).withColumnRenamed("link_no", "position"),
        manifest.facts["id_state"],
    )


def _read_graph_file(
    spark: SparkSession, path: str, chunk_bytes: int
) -> tuple[DataFrame, DataFrame, int]:
    chunks = read_json_files(spark, [path], GRAPH_FILE_LAYOUT, chunk_bytes)
    top_level_values = dict(chunks.select("key", "value").distinct().collect())
    if not top_level_values.keys() >= set(GRAPH_FILE_LAYOUT.arrays):
        raise ValueError(f"{path} is no graph: it needs the lists 'nodes' and 'links'")
    nodes, links = (
        chunks.filter(col("key") == key)
        .select("records_before", posexplode("records").alias("index", "record"))
        .select((col("records_before") + col("index")).alias("position"), "record.*")
        for key in GRAPH_FILE_LAYOUT.arrays
    )
    return nodes, links, int(top_level_values.get("id_state") or 0)


def _validate_and_commit_graph(
    nodes: DataFrame, links: DataFrame, id_state: int, graph: StoredGraph
) -> None:
    """Cast, validate and commit the records. The committed `id_state` never collides with an existing node id."""
    parsed_date = substring_index("date", "T", 1).try_cast("date")
    date_error = raise_error(concat(lit("Cannot read the date "), "date"))
    casts = {
        "type": col("type").try_cast("int"),
        "date": when(
            col("date").isNotNull() & parsed_date.isNull(), date_error
        ).otherwise(parsed_date),
    }
    drug_name = when(
        col("type") == model.DRUG_NODE, btrim(lower("name"), lit(WHITE_SPACE))
    )
    type_specific_cols = {
        field: when(
            col("type").isin(
                [
                    type_code
                    for type_code, fields in NODE_FIELDS.items()
                    if field in fields
                ]
            ),
            col(field),
        )
        for field in model.NODE_COLUMNS[2:]
    }
    nodes = nodes.withColumns(casts | {"id": col("id").try_cast("bigint")})
    graph.write_nodes(
        nodes.withColumn("name", coalesce(drug_name, "name")).withColumns(
            type_specific_cols
        ),
        nodes.count(),
    )

    # Nodes are bucketed by id, so this check does not need to shuffle them.
    bucketed_nodes = graph.table("nodes", in_buckets=True)
    is_invalid = (count("*") > 1) | (count("type") == 0) | isnull("id")
    checked_ids = bucketed_nodes.groupBy("id").agg(
        when(is_invalid, struct("id")).alias("faulty")
    )
    invalid_node, next_id = checked_ids.agg(
        F.min("faulty"), coalesce(F.max("id") + 1, lit(0))
    ).first()
    if invalid_node:
        raise ValueError(
            f"Node {invalid_node.id} is repeated, or its id or its type is no integer"
        )

    endpoint_casts = {
        f"node_{side}_id": col(f"node_{side}_id").try_cast("bigint") for side in "ab"
    }
    embedded_violation = link_violation_reason(
        col("type"),
        col("node_a_type").try_cast("int"),
        col("node_b_type").try_cast("int"),
    )
    links = (
        links.withColumns(casts | endpoint_casts)
        .select(
            col("position").alias("link_no"),
            "type",
            *endpoint_casts,
            "date",
            embedded_violation.alias("carried_fault"),
        )
        .checkpoint()
    )
    assert_valid_links(graph.table("nodes"), links, col("carried_fault"))
    graph.write_links(sound_links(graph.table("nodes"), links).checkpoint())
    graph.manifest.commit(
        id_state=max(id_state, next_id), first_unlinked_id=None, made_from=None
    )


def read_graph_elements(spark: SparkSession, location: str) -> DataFrame:
    """Read an imported graph as one table: a row per `node` and `link` with its `position`, plus one for `id_state`."""
    graph = StoredGraph(spark, location)
    nodes = graph.table("nodes").select(
        lit("node").alias("element"),
        "position",
        col("id").alias("node_id"),
        *model.NODE_COLUMNS[1:],
    )
    links = graph.links.withColumns(
        {"element": lit("link"), "position": col("link_no")}
    )
    id_state = spark.range(1, numPartitions=1).select(
        lit("id_state").alias("element"),
        col("id").alias("position"),
        lit(graph.manifest.facts["id_state"]).cast("bigint").alias("node_id"),
    )
    elements = nodes.unionByName(
        links.drop("link_no", "id", "node_b_type"), allowMissingColumns=True
    )
    return elements.unionByName(id_state, allowMissingColumns=True)
