"""The command line, from CSV files to its output."""

import pytest

import run_job
from lexitrend.settings import work_path

# Texts made up for these tests.
TOPICS = """[topic],[terms],[termWeights]
1,"[""rain"", ""storm""]","[0.5, 0.2]"
2,"[""goal"", ""match""]","[0.5, 0.2]"
"""


def _files(tmp_path, **texts):
    for name, text in texts.items():
        (tmp_path / f"{name}.csv").write_text(text, newline="")
    return [str(tmp_path / f"{name}.csv") for name in texts]


def test_trend_report_from_csv(spark, tmp_path, capsys):
    news, topics = _files(tmp_path, news='Year,News,Topic\n2016,a,"rain,storm,"\n,b,"rain,storm"\n2017,c,none\n',
                          topics=TOPICS)
    out = work_path(spark, "csv-test")
    run_job.main(["trend-report", news, topics, out])
    rows = {(r.topic_id, r.pub_year): (r.total, r.n, r.y) for r in spark.read.parquet(out).collect()}
    assert rows == {(1, 2016): (2, 1, 7.0), (1, 2017): (2, 0, 6.0), (2, 2016): (0, 0, 7.0), (2, 2017): (0, 0, 7.0)}
    assert "rain,storm" in capsys.readouterr().out


def test_missing_arguments_and_columns(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run_job.main(["label-articles"])
    assert "usage" in capsys.readouterr().err
    corpus, topics = _files(tmp_path, corpus="headline,content\na,b\n", topics=TOPICS)
    with pytest.raises(ValueError, match="title"):
        run_job.main(["label-articles", corpus, topics, work_path(spark, "csv-test")])
