"""Check the physical plan properties that determine the cost of row-wise operators on a large corpus."""

import pytest

from drugweave.llm import decontamination, language, repeats, sharding, tokens
from tests.llm.corpus import random_text, write_corpus
from tests.support import get_final_plan


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("plans"),
        [(n, random_text(n % 5, 90), "aa") for n in range(6)],
        [(1, "x y")],
    )


@pytest.fixture
def documents(spark, corpus):
    return spark.read.parquet(f"{corpus}/documents.parquet")


def test_text_operators_use_one_python_udf_and_no_shuffle(spark, corpus, documents):
    for result in (
        tokens.count_tokens(documents),
        tokens.encode_and_decode(documents).select("bpe.*"),
        language.filter_by_language_score(
            documents, language.train_language_model(documents)
        ),
        decontamination.remove_benchmark_passages(
            documents, spark.read.parquet(f"{corpus}/benchmark.parquet")
        ),
    ):
        plan = get_final_plan(result)
        assert plan.count("ArrowEvalPython") == 1 and "pythonUDF1" not in plan
        assert "ShuffleQueryStage" not in plan


def test_repeated_passage_removal_uses_no_python_udf_or_shuffle(documents):
    plan = get_final_plan(repeats.remove_later_copies(documents))
    assert "Python" not in plan and "ShuffleQueryStage" not in plan


def test_sharding_uses_no_python_udf_or_nested_loop_join(spark, corpus):
    plan = get_final_plan(sharding.document_shards(spark, corpus))
    assert not any(
        keyword in plan
        for keyword in ("Python", "Arrow", "Pandas", "NestedLoop", "Cartesian")
    )
