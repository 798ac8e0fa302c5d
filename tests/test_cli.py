"""End-to-end CLI tests, from raw CSV files to a forecast. Match results are synthetic."""

from datetime import date, timedelta

import pytest

from matchspark.cli import COMMANDS, build_parser, main
from tests.reports import read_report

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([command, "--help"])
    assert f"matchspark {command}" in capsys.readouterr().out


def test_builds_forecast_and_store_from_csv_files_without_ids(tmp_path, capsys):
    days = [date(2020, 1, 1) + timedelta(offset) for offset in range(60)]
    match_lines = [
        "United States,Iran,2,0",
        "Iran,United States,0,1",
        "Iran,South Korea,1,1",
    ]
    inputs = {
        "results": [
            "date,home_team,away_team,home_score,away_score,tournament,host.city"
        ]
        + [
            f"{day},{match_lines[i % 3]},Friendly,New Town"
            for i, day in enumerate(days)
        ],
        "old": [
            "rank_date,country_full,total_points,rank",
            "2019-01-01,USA,1600,10",
            "2019-01-01,IR Iran,1500,20",
        ],
        "new": [
            "rank,country_full,rank_date,total_points",
            "11,USA,2019-01-01,1610",
            "30,Korea Republic,2019-01-01,1400",
        ],
        "elo": [
            "date,team,rating,change",
            "1/2/2019,United States,1800,3",
            "2019-01-02,Iran,1700,0",
            "1/2/2019,South Korea,1690,1",
        ],
    }
    for name, lines in inputs.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))

    def run_cli(command):
        return main([arg.format(tmp_path) for arg in command.split()])

    source_args = "--results-path {}/results.csv --ranking-paths {}/old.csv {}/new.csv --elo-path {}/elo.csv"
    assert run_cli(f"features {source_args} --output-path {{}}/features") == 0
    first_row = read_report(tmp_path / "features").iloc[0]
    assert list(first_row[["home_team", "host.city", "diff_ranking", "diff_elo"]]) == [
        "UnitedStates",
        "NewTown",
        -9,
        100,
    ]
    artifact_args = "--features-path {}/features --model-path {}/model"
    assert (
        run_cli(
            f"train {artifact_args} --iterations 4 --learning-rate 0.5 --min-leaf-rows 5 --cutoff 2021-01-01"
        )
        == 0
    )
    capsys.readouterr()
    assert run_cli(f"predict {artifact_args} --team-a USA --team-b Iran") == 0
    output_rows = [
        line.split("|")
        for line in capsys.readouterr().out.splitlines()
        if "Wins" in line
    ]
    percentages = {label.strip(): float(pct) for _, _, label, pct, *_ in output_rows}
    assert [row[-2].strip() for row in output_rows] == [
        f"{pct:.2f}%" for pct in percentages.values()
    ]
    assert percentages["UnitedStates Wins"] > 80 > 20 > percentages["Iran Wins"]

    (tmp_path / "new.csv").write_text(
        "rank_date,country_full,total_points,rank\n2020-01-01,USA,1700,2\n"
    )
    assert (
        run_cli(
            f"create-store {source_args.replace('{}/new.csv', '')} --store-path {{}}/store"
        )
        == 0
    )
    assert (
        run_cli("update-store --store-path {}/store --ranking-files-path {}/new.csv")
        == 0
    )
    assert (
        run_cli(
            "export-store --store-path {}/store --name match_features --output-path {}/features"
        )
        == 0
    )
    first_row = read_report(tmp_path / "features").sort_values("date").iloc[0]
    assert list(first_row[["home_team", "host.city", "diff_ranking", "diff_elo"]]) == [
        "UnitedStates",
        "NewTown",
        -18,
        100,
    ]


def test_errors_print_message_and_return_nonzero_exit_code(tmp_path, capsys):
    assert main(["query", "--name", "label_matches", "--data-dir", str(tmp_path)]) == 1
    assert "match_results not found" in capsys.readouterr().err
    assert main(["query", "--name", "nothing", "--data-dir", str(tmp_path)]) == 1
    assert "Choose from: adjusted_team_strength" in capsys.readouterr().err
