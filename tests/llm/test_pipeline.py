"""The corpus pipeline on a small table made up for this test, and each of its stages on odd rows."""

import os

import corpus_pipeline
from reelflow.llm import packing
from test_documents import made_up_documents

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, component_id string"


def test_pipeline_and_its_stages(spark, tmp_dir):
    good = [(i, text) for i, text, _, _ in made_up_documents(400)]
    # Made-up contact data, in a document that is copied once.
    contact = " ".join(reversed(good[1][1].split())) + " write to jo@mail.example.com"
    rows = [*good, (1000, contact), (1001, contact), (1002, None), (1003, ""), (1004, " "), (None, good[2][1]), (3, good[3][1])]
    docs = spark.createDataFrame([(i, t, "en", None, None, "clash") for i, t in rows], SCHEMA)
    docs.write.parquet(os.path.join(tmp_dir, "documents.parquet"))
    packed = corpus_pipeline.run(spark, tmp_dir)
    ids = [r.doc_id for r in packed.collect()]
    assert 1000 in ids and 1001 not in ids and ids.count(3) == 1 and ids.count(None) == 1
    assert not {i for i, _ in good if i % 5 == 0} & set(ids) and {i for i, _ in good if i % 5} <= set(ids)

    kept = docs.filter("doc_id >= 1000")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), tmp_dir).count() == 0
        kept = stage(spark, kept, tmp_dir)
        assert kept.columns == docs.columns, name
    blanked = {r.doc_id: r for r in kept.collect()}
    assert sorted(blanked) == [1000, 1002]
    assert blanked[1000].text.endswith("write to [EMAIL]") and blanked[1000].n_chars == len(blanked[1000].text)
    assert packing.pack_documents(docs.limit(0)).count() == 0
