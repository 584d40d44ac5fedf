"""Constants for the mention graph and schemas of the jobs' input tables.

A *document* is a publication or a clinical trial. A journal *publishes* documents. A document *mentions* a drug when
its title contains the drug's name, and a journal mentions every drug that one of its documents mentions.
"""

# Node type codes of a stored graph.
PUBLICATION_NODE = 1
TRIAL_NODE = 2
JOURNAL_NODE = 3
DRUG_NODE = 4
DOCUMENT_NODES = [PUBLICATION_NODE, TRIAL_NODE]

# Link type codes of a stored graph.
PUBLISHED_LINK = 1
MENTION_LINK = 2

# Values of the `source` and `mention_type` columns.
PUBLICATION = "publication"
TRIAL = "clinical_trial"
JOURNAL = "journal"
DRUG = "drug"

# Record fields in the raw files.
DRUG_FIELDS = ("atccode", "drug")
PUBLICATION_FIELDS = ("id", "title", "date", "journal")
TRIAL_FIELDS = ("id", "scientific_title", "date", "journal")

# Schemas of the Parquet landing tables. The first column of each is its ingestion order or primary key.
RAW_DRUGS_SCHEMA = "row_no bigint, atccode string, drug string"
RAW_PUBLICATIONS_SCHEMA = "row_no bigint, id string, title string, date string, journal string, source_file string, fetched_at timestamp"
RAW_TRIALS_SCHEMA = "row_no bigint, id string, scientific_title string, date string, journal string, fetched_at timestamp"
PUBLICATION_FILES_SCHEMA = (
    "file_no bigint, file_name string, content string, fetched_at timestamp"
)
MENTION_REQUESTS_SCHEMA = (
    "request_id bigint, drug_names array<string>, requested_at timestamp"
)

# Schemas of a stored graph. Fields that do not apply to a node's type are null.
NODES_SCHEMA = "id bigint, type int, name string, atccode string, title string, date date, base_id string"
LINKS_SCHEMA = "link_no bigint, type int, node_a_id bigint, node_b_id bigint, date date"

# Output columns of a graph. Links also include their id and mention type for downstream consumers.
NODE_COLUMNS = ["id", "type", "name", "atccode", "title", "date", "base_id"]
LINK_COLUMNS = [
    "link_no",
    "id",
    "type",
    "mention_type",
    "node_a_id",
    "node_b_id",
    "date",
]

# Links validated against their nodes also include the type of their target node.
VALID_LINK_COLUMNS = [*LINK_COLUMNS, "node_b_type"]
VALID_LINKS_SCHEMA = (
    "link_no bigint, id string, type int, mention_type string, node_a_id bigint, node_b_id bigint, date date, "
    "node_b_type int"
)
