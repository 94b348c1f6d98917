"""Tests for the corpus queries on sample data, against SQL, the tokenizer and held-out labels."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

import duckdb
import pytest

from tests.llm.corpus import packed
from tests.support import assert_same_rows
from tillhouse.llm import queries, queries_sql
from tillhouse.sources.inputs import input_path

QUERIES = (
    queries.near_duplicate_groups,
    queries.toxicity_scores,
    queries.likelihood_scores,
    queries.bpe_round_trip,
    queries.exact_duplicate_groups,
    queries.language_predictions,
    queries.token_file_contents,
    queries.quality_verdicts,
    queries.packed_pieces,
    queries.shard_assignments,
)


@pytest.fixture(scope="module")
def database(spark, sample_folder):
    """Yield a DuckDB connection with the input tables and each query result registered by name."""
    with duckdb.connect() as connection, ThreadPoolExecutor(4) as pool:
        for name in ("documents", "labels"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{input_path(sample_folder, name)}'"
            )
        results = pool.map(lambda query: query(spark, sample_folder).toArrow(), QUERIES)
        for query, result in zip(QUERIES, results):
            connection.register(query.__name__, result)
        yield connection


@pytest.fixture(scope="module")
def ids(database, library_ids):
    texts = database.sql(
        "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ).fetchall()
    return {doc_id: library_ids(text) for doc_id, text in texts}


@pytest.mark.parametrize(
    ("name", "sql"),
    [
        ("exact_duplicate_groups", queries_sql.EXACT_DUPLICATE_GROUPS),
        ("near_duplicate_groups", queries_sql.NEAR_DUPLICATE_GROUPS),
        ("quality_verdicts", queries_sql.TEXT_STATISTICS),
    ],
    ids=["exact", "near", "quality"],
)
def test_query_matches_reference_sql(database, name, sql):
    assert_same_rows(
        database.table(name).to_arrow_table(), database.sql(sql).to_arrow_table()
    )


@pytest.mark.parametrize(
    ("name", "folds", "fold"),
    [
        ("toxicity_scores", 3, 1),
        ("language_predictions", 4, 2),
        ("likelihood_scores", 5, 1),
    ],
)
def test_scores_every_document_and_assigns_folds_by_id_hash(
    database, ids, name, folds, fold
):
    actual = database.sql(
        f"SELECT doc_id, held_out FROM {name} ORDER BY doc_id"
    ).fetchall()
    assert actual == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % folds == fold) for doc_id in ids
    ]


@pytest.mark.parametrize(
    ("claim", "rows", "least_share"),
    [
        (
            "predicted = 1",
            "toxicity_scores NATURAL JOIN labels WHERE held_out AND toxic = 1",
            0.75,
        ),
        (
            "predicted = 0",
            "toxicity_scores NATURAL JOIN labels WHERE held_out AND toxic = 0",
            0.97,
        ),
        (
            "lang = lang_pred",
            "language_predictions NATURAL JOIN documents WHERE held_out",
            0.99,
        ),
        ("base_score < score AND score < 0", "likelihood_scores WHERE held_out", 0.9),
        (
            "kept = (quality = 1 AND NOT base_failed)",
            "quality_verdicts NATURAL JOIN labels",
            0.99,
        ),
    ],
)
def test_models_and_rules_meet_accuracy_thresholds(database, claim, rows, least_share):
    ((pass_rate,),) = database.sql(f"SELECT avg(({claim})::int) FROM {rows}").fetchall()
    assert pass_rate >= least_share


def test_round_trip_digests_match_reference_tokenizer(database, ids, tokenizer):
    decode = tokenizer.load().decode

    def compute_length_and_digests(token_ids):
        payloads = (
            packed(token_ids),
            decode(token_ids, skip_special_tokens=False).encode(),
        )
        return len(token_ids), *(
            hashlib.sha256(payload).hexdigest() for payload in payloads
        )

    actual = database.sql("FROM bpe_round_trip ORDER BY doc_id").fetchall()
    assert actual == [
        (doc_id, *compute_length_and_digests(token_ids))
        for doc_id, token_ids in ids.items()
    ]


def test_token_files_store_documents_contiguously_in_id_order(database, ids):
    with_eos = [[*token_ids, queries.FILE_END_ID] for token_ids in ids.values()]
    starts = accumulate(map(len, with_eos), initial=0)
    expected = zip(
        ids,
        starts,
        map(len, with_eos),
        (zlib.crc32(packed(token_ids)) for token_ids in with_eos),
    )
    assert database.sql("FROM token_file_contents ORDER BY doc_id").fetchall() == list(
        expected
    )


def test_packed_pieces_cover_all_tokens_with_little_padding(database, ids):
    packed_counts = dict.fromkeys(ids, 0)
    pieces = database.sql("FROM packed_pieces ORDER BY start").fetchall()
    for doc_id, start, length, checksum, doc_tokens, _, offset in pieces:
        token_ids = [*ids[doc_id], queries.SEQUENCE_END_ID]
        assert (start, doc_tokens) == (
            packed_counts[doc_id],
            len(token_ids),
        ) and offset + length <= 4096
        assert checksum == zlib.crc32(packed(token_ids[start : start + length]))
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(token_ids) + 1 for doc_id, token_ids in ids.items()
    }
    assert sum(packed_counts.values()) > 0.99 * 4096 * len(
        {piece[5] for piece in pieces}
    )


def test_shards_are_balanced_by_byte_size(database):
    sizes = database.sql(
        "SELECT sum(size) FROM shard_assignments GROUP BY shard"
    ).fetchall()
    assert len(sizes) == queries.NUM_SHARDS and max(sizes)[0] < 1.01 * min(sizes)[0]
    texts = database.sql(
        "SELECT text, text_crc32 FROM shard_assignments NATURAL JOIN documents"
    )
    assert all(
        zlib.crc32(text.encode()) == checksum for text, checksum in texts.fetchall()
    )
