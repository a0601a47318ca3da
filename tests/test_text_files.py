"""From small text files to CSV results."""

from hotgrid.plans.text_files import run_text_analyses


def test_text_files_to_csv(spark, tmp_path):
    # Made-up points, rectangles and trips.
    files = {
        "points": ["1,1", "", "5,5", "9,north"],
        "areas": ["0,0,2,2", "6,6,4,4", "0,2,2,0"],
        "zones": ["-74,40.7,-73.9,40.8", "-74,40.7,-73.9,40.8", "0,0,1,1"],
        "trips": ["VTS;2009-01-05 10:00:00;;1;2;(-73.95,40.75);(-73.9,40.7);CASH;9", "", "VTS;NULL;;1;2;(-73.95,40.75)"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    out = run_text_analyses(spark, *(str(tmp_path / name) for name in files), out_dir=str(tmp_path / "out"), rectangle="0,0,2,2")
    got = {(r["analysis"], r["line_no"]): r["line"] for r in out.collect()}
    assert got["rangequery", 2] == "1"
    assert got["rangejoinquery", 2] == "2"
    assert got["distancejoinquery", 2] == "2"
    assert got["hotzoneanalysis", 1] == '"-74,40.7,-73.9,40.8",4'
    assert got["hotcellanalysis", 1] == "-7395,4075,5"
    assert len(list((tmp_path / "out" / "hotzoneanalysis").glob("part-*"))) == 1
