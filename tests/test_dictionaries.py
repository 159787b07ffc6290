"""Loading dictionary files and merging word-form files."""

import gzip

from threadsieve.sources import dictionaries as dic


def test_load_and_merge(spark, tmp_path):
    (tmp_path / "stop.txt").write_text("  The \n\nand\nAND\n  \t of\n", encoding="utf-8")
    (tmp_path / "exc.txt").write_text("wi  fi => wifi\n\nbad line\nE mail=>email\n", encoding="utf-8")
    with gzip.open(tmp_path / "wf_en.gz", "wt", encoding="utf-8") as f:
        f.write("routers > router\nworks > work\n\n")
    with gzip.open(tmp_path / "wf_ru.gz", "wt", encoding="utf-8") as f:
        f.write("книги > книга\nroutersx > routerx\n")
    d = dic.load_dictionaries(spark, stopwords=str(tmp_path / "stop.txt"), exceptions=str(tmp_path / "exc.txt"),
                              wordforms=[str(tmp_path / "wf_en.gz"), str(tmp_path / "wf_ru.gz")])
    assert sorted(r.term for r in d["stopwords"].collect()) == ["and", "of", "the"]
    assert sorted(tuple(r) for r in d["exceptions"].collect()) == [("e mail", "email"), ("wi fi", "wifi")]
    assert d["wordforms"].count() == 4
    merged = dic.merge_wordforms(spark, [str(tmp_path / "wf_en.gz"), str(tmp_path / "wf_ru.gz")],
                                 str(tmp_path / "merged"))
    forms = [r.form for r in merged.collect()]
    assert forms == sorted(forms) and len(forms) == 4
