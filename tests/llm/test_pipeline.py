"""The corpus pipeline over the stored tables."""

import os

from tokenizers import Tokenizer

import corpus_pipeline
from flatscope.llm import jobs, packing


def test_stages_keep_columns_and_the_last_packs_what_is_left(spark, data_root):
    root = f"{data_root}/sf0.01"
    docs = first = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.dtypes == first.dtypes
        assert 0 < kept.count() <= docs.count()
        docs = kept.checkpoint()
    labels = spark.read.parquet(f"{root}/labels.parquet")
    assert docs.join(labels.filter("quality = 0"), "doc_id").count() == 0
    # 400 labels hold about 40 toxic documents in four languages to learn from.
    assert docs.join(labels.filter("toxic = 1"), "doc_id").count() <= 0.1 * labels.filter("toxic = 1").count()
    batches = corpus_pipeline.run(spark, root)
    assert sorted(r.doc_id for r in batches.collect()) == sorted(r.doc_id for r in docs.select("doc_id").collect())


def test_one_row_of_each_group_stays_when_ids_repeat_or_are_missing(spark):
    # Texts made up for the test.
    a, b, c = ("".join(f" {word}{i}" for i in range(40)) for word in ("stone", "river", "cloud"))
    rows = [(1, a, "k"), (1, a, "l"), (1, a.upper(), "m"), (2, a, "n"), (1, b, "o"), (3, b, "p"), (None, c, "q"), (None, a, "r"), (4, None, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copy string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert kept.dtypes == docs.dtypes
    kept = [tuple(r) for r in kept.collect()]
    assert sorted((i or 0, (t or "").lower()) for i, t, _ in kept) == sorted([(1, a), (1, b), (0, c), (0, a), (4, "")])


def test_batches_keep_their_budget_in_tokens(spark, data_root):
    root = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokens = {r.doc_id: len(library.encode(r.text or "", add_special_tokens=False).ids) for r in docs.select("doc_id", "text").collect()}
    for packed in (jobs.training_batches(spark, root), corpus_pipeline.pack_batches(spark, docs, root)):
        batches = {}
        for r in packed.collect():
            assert r.n_tokens == tokens[r.doc_id] <= r.bucket_length
            batches.setdefault(r.batch_id, []).append(r.bucket_length)
        assert sum(map(len, batches.values())) == len(tokens)
        assert all(sum(b) <= packing.TOKEN_BUDGET or len(b) == 1 for b in batches.values())
