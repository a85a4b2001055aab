"""CSV price files loaded in one batch."""

from tickforge.plans.batch import cleanse_price_files


def test_files_of_all_subfolders_are_loaded(spark, tmp_path):
    header = "timestamp,symbol,price,volume,exchange,data_source"
    (tmp_path / "2025-01-06").mkdir()
    (tmp_path / "a.csv").write_bytes(f"{header}\r\n2025-01-06 05:00:00,TCS,10.5,3,NSE,x\r\n".encode())
    (tmp_path / "2025-01-06" / "b.csv").write_text(f"{header}\n2025-01-06 05:00:01,INFY,20,4,BSE,y\nno tick\n")
    (tmp_path / "empty.csv").write_text("")
    rows = cleanse_price_files(spark, str(tmp_path)).orderBy("timestamp").collect()
    assert [(r.symbol, r.price, r.volume, r.exchange, r.data_source) for r in rows] == [("TCS", 10.5, 3, "NSE", "x"), ("INFY", 20.0, 4, "BSE", "y")]


def test_files_without_a_valid_line_give_no_ticks(spark, tmp_path):
    (tmp_path / "a.csv").write_text("no tick\n\n")
    assert cleanse_price_files(spark, str(tmp_path)).collect() == []
