"""JSON exports in both file forms give the posts that the Parquet table gives."""

import gzip
import json

from textsignal.sources.tables import InputTables, read_post_archive

# Made-up posts with the characters that exports get wrong.
POSTS = [
    {"post_id": 9007199254740993, "account_id": 1, "text": "  a \"b\"\r\n\t\u00e9 \U0001f600 \u2028 ", "retweeted": True},
    {"post_id": 1330148338363795635, "text": "", "user": {"screen_name": "x", "verified": False}, "extra": [1]},
    {"text": None, "post_id": 3, "created_at": "Tue Jun 16 21:30:00 +0000 2015"},
    {"post_id": 4, "text": "[{not an array"},
]


def test_arrays_and_lines_are_read_alike(spark, tmp_path):
    folder = tmp_path / "post_archive"
    (folder / "2016").mkdir(parents=True)
    (folder / "2016" / "pretty.json").write_text("\ufeff \n" + json.dumps(POSTS[:1], indent=2), encoding="utf-8")
    (folder / "2016" / "plain.json").write_text(json.dumps(POSTS[1:2], ensure_ascii=False), encoding="utf-8")
    with gzip.open(folder / "2017.json.gz", "wt", encoding="utf-8") as file:
        file.write(json.dumps(POSTS[2]) + "\n\n" + json.dumps(POSTS[3]) + "\n{broken\n")
    (folder / "empty.json").write_text("")
    rows = {r["post_id"]: r for r in InputTables(spark, str(tmp_path)).post_archive().collect()}
    assert set(rows) == {p["post_id"] for p in POSTS} | {None}
    for post in POSTS:
        row = rows[post["post_id"]]
        assert row["text"] == post["text"] and row["retweeted"] == post.get("retweeted")
        assert row["account_id"] == post.get("account_id") and row["created_at"] == post.get("created_at")
    assert rows[POSTS[1]["post_id"]]["user"]["screen_name"] == "x"
    assert rows[None]["text"] is None


def test_a_folder_without_posts_is_an_empty_archive(spark, tmp_path):
    (tmp_path / "none.json").write_text("\n")
    assert read_post_archive(spark, str(tmp_path), "json").count() == 0
