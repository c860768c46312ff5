"""The command line runs the batch jobs end to end."""

from __future__ import annotations

import os

from salesframe.__main__ import main


def test_report_and_refresh_commands(spark, small_dir, tmp_path, capsys):
    assert main(["report", "--data", small_dir, "--out", str(tmp_path / "report")], spark) == 0
    assert main(["refresh", "--data", small_dir, "--out", str(tmp_path / "dash")], spark) == 0
    out = capsys.readouterr().out
    assert "top_products: 10 rows" in out and "kpi_by_view: 60 rows" in out
    assert os.path.isdir(tmp_path / "dash" / "month_year_matrix")


def test_load_command(spark, tmp_path, capsys):
    # Made-up extract file with one order line.
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "orders.csv").write_text(
        "Order Id,Order Date,Ship Mode,Segment,Country,City,State,Postal Code,Region,Category,"
        "Sub Category,Product Id,cost price,List Price,Quantity,Discount Percent\n"
        "1,2023-01-05,Not Available,Consumer,United States,Austin,Texas,73301,South,Furniture,"
        "Chairs,P1,10,20,1,5\n", encoding="utf-8")
    assert main(["load", "--csv", str(tmp_path / "landing"), "--table", "retail_cli.order_lines",
                 "--location", str(tmp_path / "table")], spark) == 0
    assert "1 rows stored, 1 without a ship mode" in capsys.readouterr().out
