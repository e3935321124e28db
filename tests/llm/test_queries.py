"""Test each job on the provided dataset against independently computed expected results."""

import hashlib
import html
import math
import os
import re
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import tokenizers

from marketframe.llm import queries
from marketframe.llm.bpe.codec import DEFAULT_TOKENIZER_FILE
from marketframe.llm.statements import DUPLICATE_COMPONENTS_SQL
from tests.llm.support import collect_by_id, documents
from tests.llm.test_neighbours import brute_force_neighbours
from tests.llm.test_secret_scan import PATTERNS, reference_scan
from tests.support import assert_same_rows


def column_by_id(market, table, column):
    arrow_table = pq.read_table(f"{market.path}/{table}.parquet")
    return dict(
        sorted(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))
    )


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(market):
    return {
        n: text or "" for n, text in column_by_id(market, "documents", "text").items()
    }


def test_secret_spans(spark, market, texts):
    rows = collect_by_id(queries.secret_spans(spark, market.path))
    for doc_id, spans in zip(
        texts, (reference_scan(text, group=0) for text in texts.values())
    ):
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        span_strings = [":".join(map(str, span)) for span in spans]
        assert rows[doc_id][1:5] == (*counts, sha256(",".join(span_strings).encode()))
        assert set(span_strings) <= set(rows[doc_id].spans.split(","))


def test_secret_spans_cover_full_match(spark, tmp_path):
    # These are fake credentials for testing.
    rows = [
        f"😀 Token = '{'0a9f' * 6}' AKIA{'Q7' * 8}",
        f"{'0' * 23}api_key:abcdef token=abc",
        None,
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spans = "assign:2:35,hex:11:35,access:37:57", "hex:0:24,assign:23:37", ""
    counts = (1, 1, 1), (1, 0, 1), (0, 0, 0)
    actual = collect_by_id(queries.secret_spans(spark, str(tmp_path)))
    expected = [
        (*doc_counts, sha256(doc_spans.encode()), doc_spans)
        for doc_counts, doc_spans in zip(counts, spans)
    ]
    assert [actual[doc_id][1:6] for doc_id in range(len(rows))] == expected


def test_duplicate_components(spark, market):
    connection = duckdb.connect()
    connection.read_parquet(f"{market.path}/documents.parquet").create_view("documents")
    expected = connection.sql(DUPLICATE_COMPONENTS_SQL).to_arrow_table()
    assert_same_rows(queries.duplicate_components(spark, market.path), expected)


def test_page_texts(spark, market):
    rows = collect_by_id(queries.page_texts(spark, market.path), "page_id")
    for page_id, page in column_by_id(market, "pages", "html").items():
        article = re.search("(?s)<article>(.*)</article>", page)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert rows[page_id].text == "\n".join(filter(None, blocks))


def test_document_licenses(spark, market, texts):
    markers = {
        "Apache": "Apache",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General",
        "MIT": "MIT Lic",
    }
    markers["proprietary"] = "All rights reserved"
    rows = collect_by_id(queries.document_licenses(spark, market.path))
    expected = {
        n: [name for name in markers if markers[name] in text]
        for n, text in texts.items()
    }
    assert {doc_id: row.licenses for doc_id, row in rows.items()} == expected


def test_benchmark_contamination(spark, market, texts):
    items = column_by_id(market, "benchmark", "text").values()
    rows = collect_by_id(queries.benchmark_contamination(spark, market.path))
    expected = {n: any(item in text for item in items) for n, text in texts.items()}
    assert {doc_id: row.contaminated for doc_id, row in rows.items()} == expected


def test_embedding_neighbours(spark, market):
    points = np.array(list(column_by_id(market, "embeddings", "embedding").values()))
    expected = brute_force_neighbours(points, range(0, len(points), 100))
    assert_same_rows(queries.embedding_neighbours(spark, market.path), expected)


def test_toxicity_scores(spark, market, texts):
    rows = collect_by_id(queries.toxicity_scores(spark, market.path))
    assert all(rows[n].held_out == (zlib.crc32(b"%d" % n) % 5 == 0) for n in texts)
    labels = column_by_id(market, "labels", "toxic")
    assert (
        np.mean([rows[n].predicted == labels[n] for n in labels if rows[n].held_out])
        > 0.93
    )


def test_token_digests(spark, market, texts):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    )
    expected = []
    for doc_id, text in texts.items():
        ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        expected.append(
            (doc_id, len(ids), sha256(np.array(ids, "<u4")), sha256(text.encode()))
        )
    assert_same_rows(queries.token_digests(spark, market.path), expected)


def test_language_model_scores(spark, market, texts):
    tokens = {n: [*text.encode().lower().split(), None] for n, text in texts.items()}
    held_out = {n: zlib.crc32(b"%d" % n) % 7 == 2 for n in texts}
    counts = Counter(token for n in texts if not held_out[n] for token in tokens[n])
    total, expected = counts.total(), []
    for doc_id, doc_tokens in tokens.items():
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        n_in_vocab = sum(token in counts for token in doc_tokens)
        expected.append(
            (doc_id, held_out[doc_id], len(doc_tokens), n_in_vocab, total, base_score)
        )
    scores = queries.language_model_scores(spark, market.path).toArrow()
    assert_same_rows(scores.drop_columns("score"), expected)
    held_out_scores = scores.to_pandas().query("held_out")
    assert held_out_scores.base_score.sum() < held_out_scores.score.sum() < 0
