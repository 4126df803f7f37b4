"""The command line runs the whole analysis in a fresh process."""

import os
import subprocess
import sys

from tests.test_sources_and_reports import write_feedback_csvs, write_news_csv

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_command_line_writes_all_reports(tmp_path):
    news = str(tmp_path / "news.csv")
    write_news_csv(news)
    feedback = str(tmp_path / "fb")
    write_feedback_csvs(feedback)
    out = str(tmp_path / "reports")
    env = dict(os.environ, PYTHONPATH=ROOT)
    done = subprocess.run(
        [sys.executable, "-m", "newslens", "--news", news, "--feedback", feedback, "--out", out,
         "--master", "local[2]"],
        cwd=str(tmp_path), env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert sorted(os.listdir(out)) == ["cooccurrence", "popularity", "sentiment", "word_frequency"]
    assert "word_frequency" in done.stdout
