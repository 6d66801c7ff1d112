"""Tests for chunking, indexing and search. All documents are synthetic."""

from pathlib import Path

import pytest

from modelkeel import stand_ins
from modelkeel.errors import TooManyFailuresError
from modelkeel.jobs import indexing, qa_generation
from modelkeel.operators.retrieval.chunks import (
    ChunkingSettings,
    LinkSettings,
    parse_and_chunk_documents,
)
from modelkeel.operators.retrieval.search import assign_search_cells
from tests.support import assert_rows, assert_same, records, make_topic_vectors

FILE_SCHEMA = "path string, content binary"
EXPORTS = {
    "docs/v1/kept.md": "same  words",
    "docs/v2/kept.md": "same\r\nwords",
    "docs/v1/edited.txt": "word " * 1600,
    "docs/v2/edited.txt": "word " * 800,
    "docs/v1/moved.py": "pass",
    "docs/v2/é/moved.py": "pass",
    "docs/v2/new.html": "<p>Fresh text.</p>",
    "docs/v2/empty.md": "",
    "docs/v2/ignored.log": "noise",
}


def stored_files():
    return [{"path": path, "content": text.encode()} for path, text in EXPORTS.items()]


def test_refresh_reports_status_per_chunk(checked_query):
    rows = checked_query("refresh_vector_index", stored_files=stored_files())
    embedded_ids = sorted(row["chunk_id"] for row in rows if row["embedded"])
    assert embedded_ids == ["edited.txt#1", "new.html#0"]


def test_generates_questions_in_every_style(checked_query):
    assert len(checked_query("generate_qa_pairs", stored_files=stored_files())) == 5


def test_question_generation_fails_on_invalid_responses(frame, output):
    chunks = parse_and_chunk_documents(frame(FILE_SCHEMA, [("a.txt", b"text")]))
    with pytest.raises(TooManyFailuresError):
        qa_generation.generate_qa_pairs(
            chunks, output, lambda style, context: "Gladly!"
        )


def test_refresh_embeds_new_texts_once_and_recovers_from_failure(
    spark, frame, tmp_path, output
):
    log = tmp_path / "calls.txt"

    def logging_embedder(texts):
        with log.open("a") as file:
            file.write(",".join(texts) + "\n")
        return stand_ins.hashing_embedder(texts)

    def failing_embedder(texts):
        raise ConnectionError("The embedder is down.")

    def refresh(text, embed, path=output):
        log.write_text("")
        files = frame(FILE_SCHEMA, [("a.txt", text.encode())])
        indexing.refresh_index(
            files, path, embed, ChunkingSettings(size=1), batch_size=2
        ).collect()
        return [call.split(",") for call in log.read_text().split()]

    def read_index(path):
        return records(indexing.open_index(spark, path).read())

    refresh("a b c d e f g h i j k l m", logging_embedder)
    initial_records = read_index(output)
    updated_text = "a c n n o p q r s t"
    with pytest.raises(Exception, match="The embedder is down"):
        refresh(updated_text, failing_embedder)
    assert_same(read_index(output), initial_records)
    calls = refresh(updated_text, logging_embedder)
    assert sorted(sum(calls, [])) == list("nopqrst") and max(map(len, calls)) == 2
    assert (
        refresh(updated_text, failing_embedder) == []
        and not Path(output, "change=3").exists()
    )
    refresh(updated_text, logging_embedder, f"{tmp_path}/anew")
    assert_same(read_index(output), read_index(f"{tmp_path}/anew"))


def test_chunks_overlap_and_include_document_title(frame):
    page = b"<HEAD><title> T </title></HEAD><header>a</header>b<script>x<y</script> c&amp; d"
    files = frame(
        FILE_SCHEMA, [("p.html", page), ("dir/n.md", b"#x \xff"), ("skip.py", b"z")]
    )
    links = LinkSettings("/docs/", (r"\.md$", ""))
    chunks = parse_and_chunk_documents(
        files, links, ChunkingSettings([".html", ".md"], size=3, overlap=1)
    )
    assert_rows(chunks.select("url").distinct(), [("/docs/p.html",), ("/docs/dir/n",)])
    expected = ["T\na b c&amp;", "T\nc&amp; d", "n.md\n#x \ufffd"]
    assert_rows(chunks.select("content"), [(content,) for content in expected])


@pytest.mark.parametrize("passages", [1, 3, 1500])
def test_approximate_search_has_high_recall(checked_query, passages):
    vectors = make_topic_vectors("passage", passages, 12) + make_topic_vectors(
        "query", 400, 12
    )
    duplicates = [vectors[0] | {"text_id": f"copy-{n}"} for n in range(passages // 2)]
    assert checked_query("approximate_vector_search", eval_vectors=vectors + duplicates)


def test_table_descriptions_truncate_long_values_after_ranking(checked_query):
    names = ["x" * 100 + "a", "x" * 100 + "b", "z", "z", "Z", None, None, None]
    tables = dict.fromkeys(
        ["orders", "lineitem", "part", "supplier", "nation", "region"], []
    )
    rows = checked_query(
        "table_context_chunks", customer=[{"c_name": n} for n in names], **tables
    )
    assert [row["sample_values"] for row in rows if row["sample_values"]] == [
        ["z", "Z", "x" * 100]
    ]


def test_candidate_ratio_decreases_with_index_size_and_probe_count_varies_by_query(
    frame,
):
    def make_vectors(kind, count):
        rows = [
            (row["text_id"], row["embedding"])
            for row in make_topic_vectors(kind, count, 3)[:count]
        ]
        return frame(
            "id string, vector array<double>",
            [(text_id, v[:10]) for text_id, v in rows],
        )

    candidate_ratios = []
    for passages in (600, 12_000):
        probes_df, index_df = assign_search_cells(
            make_vectors("query", 200), make_vectors("passage", passages), k=10
        )
        candidate_ratios.append(
            probes_df.join(index_df, "scope").count() / (200 * passages)
        )
        assert (
            probes_df.groupBy("probe_id").count().select("count").distinct().count() > 3
        )
    assert candidate_ratios[1] < 0.7 * candidate_ratios[0]
