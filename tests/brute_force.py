"""Naive pure-Python reference implementations of the logic that cannot be expressed in SQL."""

import datetime as dt
import json
import re

from drugweave.functions.columns import MISSING_MARKERS
from drugweave.model import PUBLICATION_FIELDS
from tests.support import run_reference_query, read_table_rows

DATE_FORMATS = {
    "iso": (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
    "month_first": (r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
    "day_first": (r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y"),
    "named_month": (r"\d\d? [A-Za-z]+ \d{4}", "%d %B %Y"),
}


def clean_text(text):
    cleaned = re.sub(r"\\x\w\w", "", (text or "").lower().strip())
    return cleaned if cleaned.strip() else None


def parse_date_candidates(text):
    """Return every valid parse of the date, keyed by format name in priority order."""
    candidates, text = {}, (text or "").strip(" ")
    for name, (pattern, date_format) in DATE_FORMATS.items():
        if re.fullmatch(pattern, text, re.ASCII):
            try:
                candidates[name] = dt.datetime.strptime(text, date_format).date()
            except ValueError:
                pass
    return candidates


def parse_date(text):
    return next(iter(parse_date_candidates(text).values()), None)


def parse_csv_rows(text):
    """Parse CSV text into rows, or return None if its quoting is malformed."""
    rows, row, field, state = [], [], "", "start"
    for token in [*re.findall(r"\r\n|.", text, re.DOTALL), "end"]:
        if state == "quoted":
            state, field = ("closed", field) if token == '"' else (state, field + token)
        elif token == '"' and state != "plain":
            state, field = "quoted", field + token * (state == "closed")
        elif token == ",":
            row, field, state = [*row, field], "", "start"
        elif token in ("\n", "\r\n", "end"):
            rows += [[*row, field]] if row or state != "start" else []
            row, field, state = [], "", "start"
        elif state == "closed":
            return None
        else:
            state, field = "plain", field + token
    return None if state == "quoted" else rows


def read_csv(text):
    rows = parse_csv_rows(text)
    if rows is None or any(len(row) > len(rows[0]) for row in rows):
        return "malformed", None
    if not set(PUBLICATION_FIELDS) <= set(rows[0]):
        return "missing_column", None
    padded = (
        [
            None if value in MISSING_MARKERS else value
            for value in row + [""] * len(rows[0])
        ]
        for row in rows[1:]
    )
    return "ok", [
        [row[rows[0].index(name)] for name in PUBLICATION_FIELDS] for row in padded
    ]


def read_json(text):
    for bracket in "}]":
        text = re.sub(rf",[ \t\r\n]+\{bracket}", bracket, text)
    try:
        objects = json.loads(text, parse_constant=int)
    except (ValueError, RecursionError):
        return "malformed", None
    if type(objects) is not list or any(type(entry) is not dict for entry in objects):
        return "malformed", None
    values = ([entry.get(name) for name in PUBLICATION_FIELDS] for entry in objects)
    return "ok", [
        [str(value) if type(value) in (str, int) else None for value in record]
        for record in values
    ]


def parse_file(name, content):
    """Return the format, parse status and records of an input file."""
    file_format = next(
        (extension for extension in ("csv", "json") if name.endswith(f".{extension}")),
        None,
    )
    text = (content or "").removeprefix("\ufeff")
    if file_format is None:
        return None, "unknown_extension", None
    if not text.strip(" \t\r\n"):
        return file_format, "empty", None
    return file_format, *(read_csv if file_format == "csv" else read_json)(text)


def iter_file_records(files, formats=("csv", "json")):
    for file_no, name, content, *_ in files:
        file_format, _, records = parse_file(name, content)
        if file_format in formats:
            yield from (
                (file_no, record_no, *record)
                for record_no, record in enumerate(records or [], 1)
            )


def read_file_publications(folder):
    first_by_title = {}
    for file_no, record_no, source_id, title, date, journal in iter_file_records(
        read_table_rows(folder, "publication_files")
    ):
        record = (
            file_no,
            record_no,
            clean_text(source_id),
            clean_text(title),
            parse_date(date),
            clean_text(journal),
        )
        first_by_title.setdefault(clean_text(title), record)
    return list(first_by_title.values())


def read_cleaned_tables(folder):
    """The four tables in order, each record as `name, atccode, base_id, title, date, journal`."""
    publications = {}
    for record in read_file_publications(folder) + sorted(
        run_reference_query(folder, "curate_publications")
    ):
        publications.setdefault(record[-3], (None, None, *record[-4:]))
    trials = [
        (None, None, *row[1:])
        for row in sorted(run_reference_query(folder, "curate_trials"))
    ]
    journals = {record[-1] for record in [*publications.values(), *trials]} - {None}
    drugs = sorted(run_reference_query(folder, "curate_drugs"), key=lambda row: row[2])
    return {
        "drugs": [(name, code, None, None, None, None) for name, code, *_ in drugs],
        "journals": [(name, None, None, None, None, None) for name in sorted(journals)],
        "publications": list(publications.values()),
        "clinical_trials": trials,
    }


def read_cleaned_records(folder):
    return [
        (name, i, *record)
        for name, table in read_cleaned_tables(folder).items()
        for i, record in enumerate(table)
    ]


def graph(folder):
    """Return the expected rows of `graph_nodes`, `build_graph` and `run_all_stages`."""
    typed_records = [
        (code, *record)
        for code, table in zip((4, 3, 1, 2), read_cleaned_tables(folder).values())
        for record in table
    ]
    nodes = [
        (i, code, name, atc, title, date, base_id)
        for i, (code, name, atc, base_id, title, date, _) in enumerate(typed_records)
    ]
    journals = {node[2]: node[0] for node in nodes if node[1] == 3}
    documents = [
        (node, journals.get(typed_records[node[0]][-1]))
        for node in nodes
        if node[1] < 3
    ]
    drugs = {node[0]: node[2] for node in nodes if node[1] == 4}
    mentions = [
        (drug, node, journal)
        for drug in drugs
        for node, journal in documents
        if drugs[drug] in (node[4] or "")
    ]

    links = {
        (journal, node[0]): (1, None, node[5])
        for node, journal in documents
        if journal is not None
    }
    links |= {
        (drug, node[0]): (2, ["publication", "clinical_trial"][node[1] - 1], node[5])
        for drug, node, _ in mentions
    }
    for drug, node, journal in mentions:
        if journal is not None:
            links.setdefault((drug, journal), (2, "journal", node[5]))

    counts = {
        name: sum(b == journal for _, b in links) for name, journal in journals.items()
    }
    return (
        nodes,
        [
            (f"{a}_{b}", i, code, kind, a, b, date)
            for i, ((a, b), (code, kind, date)) in enumerate(links.items())
        ],
        [
            (journals[name], name, n, 1 + sum(other > n for other in counts.values()))
            for name, n in counts.items()
            if n
        ],
    )


def build_adjacency(nodes, edges):
    adjacency = {node: set() for node in nodes}
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def distances(adjacency, sources):
    hops = dict.fromkeys(sources, 0)
    queue = list(sources)
    for node in queue:
        for neighbour in adjacency[node]:
            if neighbour not in hops:
                hops[neighbour] = hops[node] + 1
                queue.append(neighbour)
    return hops


def components(adjacency):
    """Map each node to the smallest node in its connected component."""
    component_ids = {}
    for node in sorted(adjacency):
        if node not in component_ids:
            component_ids |= dict.fromkeys(distances(adjacency, [node]), node)
    return component_ids


def cores(adjacency):
    """Compute k-core numbers by repeatedly removing the node with the lowest degree."""
    remaining = set(adjacency)
    core = 0
    core_numbers = {}
    while remaining:
        degree, node = min(
            (len(remaining.intersection(adjacency[node])), node) for node in remaining
        )
        core_numbers[node] = core = max(core, degree)
        remaining.remove(node)
    return core_numbers
