from tokenizers import Tokenizer

import corpus_pipeline
from landfall.llm import bpe, jobs
from tests.llm.support import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    generate_text,
    table,
    replace_word,
)


def run_pipeline_on_rows(spark, data_dir, rows):
    docs_df = documents(spark, rows).selectExpr(
        "*", "CAST(length(text) AS LONG) AS n_chars"
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    table(
        spark, "item_id long, text string", [(1, generate_text(50, 30))]
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    result_df = corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))
    stage_dfs = [
        spark.read.parquet(str(data_dir / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs)
    return result_df, stage_dfs


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    footer = generate_text(60, 12)
    rows = [
        (1, f"{generate_text(1, 100)}\n{footer}"),
        (2, f"{generate_text(2, 100)}\n{footer.title()}!"),
        (3, " ".join(f"{word}###" for word in generate_text(3, 100).split())),
        (4, f"{generate_text(1, 100)}\n{footer}"),
        (5, replace_word(generate_text(2, 100), 50, "rewrapped\n")),
        (6, f"{generate_text(6, 100)} {generate_text(50, 10)}"),
        (7, f"{generate_text(7, 100)} {generate_text(50, 9)}"),
        *EDGE_CASE_ROWS,
    ]
    expected_rows = [
        rows[0],
        (2, generate_text(2, 100)),
        rows[6],
        (None, generate_text(904, 30)),
        (907, generate_text(907, 150_000)),
    ]
    expected_rows += [(905, generate_text(905, 30)), (905, generate_text(906, 30))]
    tokenizer = Tokenizer.from_str(bpe.read_tokenizer(jobs.TOKENIZER_FILE))

    result_df, stage_dfs = run_pipeline_on_rows(spark, tmp_path, rows)

    doc_ids_by_stage = [
        [
            doc_id
            for (doc_id,) in sort_rows(stage_df.filter("doc_id < 900").select("doc_id"))
        ]
        for stage_df in stage_dfs
    ]
    assert doc_ids_by_stage == [
        [1, 2, 4, 5, 6, 7],
        [1, 2, 5, 6, 7],
        [1, 2, 6, 7],
        [1, 2, 7],
    ]
    assert sort_rows(stage_dfs[-1].select("doc_id", "text", "n_chars")) == sort_rows(
        (*row, len(row[1])) for row in expected_rows
    )
    assert sort_rows(result_df.select("doc_id", "ids")) == sort_rows(
        (doc_id, tokenizer.encode(text).ids) for doc_id, text in expected_rows
    )


def test_near_duplicate_with_several_edited_lines_is_fully_removed(spark, tmp_path):
    lines = [generate_text(seed, 20) for seed in range(10, 18)]
    edited_lines = [
        replace_word(line, i, "changed") if i % 2 else line
        for i, line in enumerate(lines)
    ]
    rows = [
        (1, "\n".join(lines)),
        (2, "\n".join(edited_lines)),
        (3, generate_text(3, 100)),
    ]

    _, (after_quality_df, _, after_near_dedup_df, _) = run_pipeline_on_rows(
        spark, tmp_path, rows
    )

    assert sort_rows(after_quality_df.select("doc_id", "text")) == sort_rows(rows)
    assert sort_rows(after_near_dedup_df.select("doc_id", "text")) == sort_rows(
        [rows[0], rows[2]]
    )


def test_empty_input_produces_empty_output_at_every_stage(spark, tmp_path):
    result_df, stage_dfs = run_pipeline_on_rows(spark, tmp_path, [])

    assert all(df.isEmpty() for df in (*stage_dfs, result_df))
