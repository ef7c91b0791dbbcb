"""End-to-end tests of CLI jobs on small inputs. All personal and flight data is synthetic."""

import csv
import json

import pytest
from pyspark.sql import functions as F

from tallyhouse.cli import main
from tallyhouse.jobs import QUERIES
from tallyhouse.plain_sql import plain_sql
from tallyhouse.plans.customers.exports import read_export
from tallyhouse.plans.flights import feed
from tallyhouse.plans.flights.reports import FlightWarehouse, WarehouseLoadError
from tallyhouse.plans.web.facts import SessionFactsTable
from tallyhouse.sources.tables import SchemaMismatchError
from tallyhouse.streaming.ingest import MessageIngestPipeline
from tests.support import (
    assert_rows,
    assert_same_result,
    utc_timestamp,
    physical_plan,
    collect_rows,
    run_sql,
    create_source_df,
)

PERSON_HEADER = (
    "first_name,last_name,gender,past_3_years_shop_purchases,DOB,job_title,"
    "job_industry_category,wealth_segment,deceased_indicator,owns_car,tenure"
)
ADDRESS_HEADER = "address,postcode,state,country,property_valuation"

DEMOGRAPHICS_CSV = f"""customer_id,{PERSON_HEADER},default
9,Ana,Vel,F,3,1987-12-20,Cook,Health,Mass Customers,Y,No,4.0,junk
2,Bo,,M,5,,,,High Net Worth,N,Yes,,
"""
ADDRESSES_CSV = f"""customer_id,{ADDRESS_HEADER}
2,"1 ""Elm"" Row,
Upper Flat",2000,New South Wales,Australia,7
"""
TRANSACTIONS_CSV = """\
transaction_id,product_id,customer_id,transaction_date,online_order,order_status,brand,\
product_line,product_class,product_size,list_price,standard_cost,product_first_sold_date,\
,Unnamed: 14
1,0,2,2017-10-01,TRUE,Approved,a,b,c,d,2000.5,"$1,234.50",41245,,
2,1,2,2017-12-30,False,Approved,a,b,c,d,10,$5.00,41245,x,
3,1,2,2017-12-31,False,Approved,a,b,c,d,10,$5.00,41245,,
4,1,9,2017-11-01,False,Cancelled,a,b,c,d,10,$5.00,41245,,
,,,,,,,,,,,,,,
"""
PROSPECTS_CSV = f"""{PERSON_HEADER},{ADDRESS_HEADER},Rank
Cy,Orr,Male,1,1980-01-01,Cook,Health,Mass Customers,N,No,2,1 Row,2000,NSW,Australia,8,7
Di,,Female,1,2001-01-01,Cook,Retail,Mass Customers,N,No,2,2 Row,3000,VIC,Australia,10,3
Ed,Ash,Male,1,2001-01-01,Cook,Retail,Mass Customers,N,No,2,3 Row,3000,VIC,Australia,11,1
"""


@pytest.fixture
def run(spark):
    def run_job(job, **options):
        argv = [job]
        for name, value in options.items():
            argv += [
                f"--{name.replace('_', '-')}",
                *([] if value is True else [str(value)]),
            ]
        main(argv, spark)

    return run_job


@pytest.fixture
def file(tmp_path):
    def write_file(name, contents):
        text = contents if isinstance(contents, str) else json.dumps(contents, indent=1)
        (tmp_path / name).write_text(text)
        return str(tmp_path / name)

    return write_file


def read_saved_csv(output_dir, *columns):
    rows = []
    for path in sorted(output_dir.glob("part-*")):
        with path.open(newline="") as csv_file:
            rows += [
                tuple(row[name] for name in columns) for row in csv.DictReader(csv_file)
            ]
    return rows


def test_cli_lists_queries_and_writes_results(run, spark, small_dir, tmp_path, capsys):
    run("list")
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)

    run("query", name="top_pages", data=small_dir, output=tmp_path / "pages")
    output_df = spark.read.parquet(str(tmp_path / "pages"))
    assert_same_result(output_df, run_sql(plain_sql("top_pages"), small_dir))
    with pytest.raises(ValueError, match="top_pages"):
        run("query", name="no_such_query", data=small_dir)


def test_web_report_applies_settings_and_overwrites_output(
    run, file, spark, small_dir, tmp_path
):
    import_dir = tmp_path / "copies"
    output_dir = tmp_path / "report"
    settings = {"period": {"start": "2013-06-01"}, "segment": {"sources": ["BSearch"]}}
    run("web-import", source=small_dir, output=import_dir)
    run("web-report", study="traffic", data=import_dir, output=output_dir)
    settings_path = file("settings.json", settings)
    run(
        "web-report",
        study="traffic",
        data=import_dir,
        output=output_dir,
        settings=settings_path,
    )

    expected_sql = f"""SELECT count(*) FROM ({plain_sql("paid_search_sessions")})
                 WHERE utm_source = 'bsearch' AND began >= '2013-06-01'"""
    output_df = spark.read.parquet(str(output_dir / "conversion_rate")).select(
        "sessions"
    )
    assert_rows(output_df, collect_rows(run_sql(expected_sql, small_dir)))


def test_data_quality_job_cleans_spreadsheet_exports(run, file, tmp_path):
    output_dir = tmp_path / "clean"
    for state in ("Victoria", "New South Wales"):
        run(
            "data-quality",
            demographics=file("demographics.csv", DEMOGRAPHICS_CSV),
            addresses=file(
                "addresses.csv", ADDRESSES_CSV.replace("New South Wales", state)
            ),
            transactions=file("transactions.csv", TRANSACTIONS_CSV),
            output=output_dir,
        )
    cleaned_cols = ("last_name", "gender", "job_title", "tenure", "age_class")
    assert read_saved_csv(output_dir / "demographics", *cleaned_cols) == [
        ("Bo", "Male", "Cook", "4", "40")
    ]
    addresses = read_saved_csv(output_dir / "addresses", "address", "state")
    assert addresses == [('1 "Elm" Row,\nUpper Flat', "NSW")]
    assert len(read_saved_csv(output_dir / "transactions")) == 3
    assert read_saved_csv(
        output_dir / "recent_transactions", "transaction_date", "standard_cost"
    ) == [
        ("2017-12-30", "5.00"),
        ("2017-10-01", "1234.50"),
    ]
    report_cols = ("table_name", "column_name", "null_count")
    assert ("demographics", "job_title", "1") in read_saved_csv(
        output_dir / "reports/missing_before", *report_cols
    )
    assert ("demographics", "job_title", "0") in read_saved_csv(
        output_dir / "reports/missing_after", *report_cols
    )


def test_customer_study_profiles_and_scores_exports(run, file, spark, tmp_path):
    csv_contents = {
        "demographics": DEMOGRAPHICS_CSV,
        "addresses": ADDRESSES_CSV,
        "transactions": TRANSACTIONS_CSV,
        "prospects": PROSPECTS_CSV,
    }
    export_paths = {
        name: file(f"{name}.csv", text) for name, text in csv_contents.items()
    }
    run("customer-study", **export_paths, output=tmp_path / "study")
    run("customer-study", **export_paths, output=tmp_path / "study", study="insights")

    def read_output(name):
        return spark.read.parquet(str(tmp_path / "study" / name))

    assert len(list(tmp_path.glob("study/[a-z]*"))) == 9 + 7
    price_stats_df = read_output("describe_numeric").filter(
        "column_name = 'list_price'"
    )
    assert_rows(price_stats_df.select("value_count", "median"), [(4, 10.0)])
    assert_rows(read_output("rfm_scores").select("customer_id", "frequency"), [(2, 3)])
    assert_rows(
        read_output("target_prospects").select("first_name"), [("Cy",), ("Di",)]
    )


def test_flight_archive_round_trips_arbitrary_directions_with_single_scan(
    spark, tmp_path
):
    directions = [
        "",
        "a",
        "A",
        " a",
        "a/b=c",
        "../%2F",
        "é" * 300,
        *map(str, range(60)),
    ]
    records = [
        {"direction": direction, "first_seen": n}
        for n, direction in enumerate(directions)
    ]
    feed.write_flight_archive(
        create_source_df(spark, "flight_records", records), str(tmp_path)
    )
    flights_df = feed.read_flight_archive(spark, str(tmp_path))
    assert physical_plan(flights_df).count(") Scan json") == 1
    assert_rows(flights_df.select("first_seen", "direction"), enumerate(directions))


@pytest.mark.parametrize(
    ("job", "report"),
    [
        ("conversion-scores", "quality"),
        ("prospect-scores", "quality"),
        ("traffic-forecast", "errors"),
    ],
)
def test_model_jobs_write_evaluation_metrics(
    run, spark, small_dir, tmp_path, job, report
):
    run(job, data=small_dir, output=tmp_path)
    assert None not in spark.read.parquet(str(tmp_path / report)).first()


def test_product_offers_and_tier_history_register_tables(
    run, spark, small_dir, tmp_path
):
    run("product-offers", data=small_dir, output=tmp_path / "offers", offers=1)
    top_offers = run_sql(
        f"FROM ({plain_sql('product_recommendations')}) WHERE place = 1", small_dir
    )
    assert_same_result(spark.table("customer_offers"), top_offers)
    run("tier-history", data=small_dir, output=tmp_path / "stays")
    current_tiers_df = spark.table("customer_tier_stays").filter("valid_to IS NULL")
    expected_tiers = run_sql(plain_sql("rfm_scores"), small_dir).select(
        ["customer_id", "tier"]
    )
    assert_same_result(current_tiers_df.select("customer_id", "tier"), expected_tiers)


def test_read_export_raises_on_schema_mismatch(file, spark):
    export_path = file("addresses.csv", ADDRESSES_CSV.replace("postcode", "zip"))
    with pytest.raises(SchemaMismatchError, match="postcode.*zip"):
        read_export(spark, export_path, "customer_addresses")


def test_target_prospects_are_written_in_rank_order(run, file, tmp_path):
    export_path = file("prospects.csv", PROSPECTS_CSV)
    output_dir = tmp_path / "targets"
    run("target-prospects", export=export_path, output=output_dir)
    assert read_saved_csv(output_dir, "last_name", "meets_all") == [
        ("Di", "false"),
        ("Orr", "true"),
    ]

    criteria_path = file("criteria.json", {"require_all": True})
    run(
        "target-prospects",
        export=export_path,
        output=output_dir,
        criteria=criteria_path,
    )
    assert read_saved_csv(output_dir, "last_name") == [("Orr",)]


def test_flight_report_from_feed_files(run, file, spark, tmp_path):
    flight = {
        "estDepartureAirport": "XAAA",
        "estArrivalAirport": "XHUB",
        "firstSeen": 60,
    }
    airport = (
        '1,"Alpha, North",Alton,Aland,AAA,XAAA,1.5,\\N,10,0,U,Etc/UTC,airport,test\n'
    )
    config = {
        "arrivals": file(
            "arrival.json", [flight, flight | {"estDepartureAirport": "XNEW"}]
        ),
        "departures": file("departure.json", []),
        "airports": file("airports.csv", airport),
        "output": str(tmp_path / "results"),
    }
    run("flight-report", config=file("config.json", config))

    def read_output(name):
        return spark.read.parquet(f"{config['output']}/{name}")

    departure_time = utc_timestamp("1970-01-01T00:01")
    assert_rows(
        read_output("arrival_airport"),
        [
            ("XHUB", "XAAA", "Alton", "Aland", 1.5, None, departure_time, None),
            ("XHUB", "XNEW", None, None, None, None, departure_time, None),
        ],
    )
    assert_rows(read_output("top_countries_arriving"), [("Aland", 1), (None, 1)])
    assert_rows(read_output("num_flights_arriving"), [(2,)])
    assert_rows(read_output("num_flights_departing"), [(0,)])
    assert (
        read_output("departure_airport").isEmpty()
        and read_output("top_countries_departing").isEmpty()
    )


def test_flight_extracts_match_source_record_counts(run, awkward_dir, tmp_path):
    run("flight-extracts", data=awkward_dir, output=tmp_path)
    counts = run_sql(
        "SELECT direction, count(*) FROM flight_records GROUP BY ALL", awkward_dir
    )
    for direction in ("arrival", "departure"):
        arrays = [
            json.loads(path.read_text())
            for path in (tmp_path / direction).glob("part-*")
        ]
        assert sum(map(len, arrays)) == dict(collect_rows(counts))[direction]


def test_failed_table_load_does_not_block_other_tables(run, spark, small_dir, tmp_path):
    run(
        "flight-refresh",
        data=small_dir,
        output=tmp_path,
        run_date="2024-01-01",
        dataset="trial",
    )
    arrivals_df = spark.read.parquet(str(tmp_path / "results/arrival_airport"))
    results = {
        "arrival_airport": arrivals_df.withColumn(
            "city", F.raise_error("unreadable").cast("string")
        ),
        "num_flights_arriving": spark.range(7, 8).toDF("flights"),
    }
    with pytest.raises(WarehouseLoadError) as exc_info:
        FlightWarehouse(spark, str(tmp_path), "trial").replace_tables(results)
    assert exc_info.value.tables == ["arrival_airport"]
    assert_rows(spark.table("trial.num_flights_arriving"), [(7,)])
    assert_same_result(spark.table("trial.arrival_airport"), arrivals_df)


def test_ad_hoc_sql_is_case_insensitive_and_uses_sunday_based_weeks(
    spark, awkward_dir, tmp_path
):
    statement = """
        SELECT min(date(created_at)) AS week_start_date, count(*) AS sessions
        FROM website_sessions
        WHERE utm_source = 'GSEARCH' AND utm_campaign = 'nonbrand'
        GROUP BY year(created_at), week(created_at)"""
    session = spark.newSession()
    output_dir = str(tmp_path / "answer")
    session.conf.set("spark.sql.session.timeZone", "UTC")
    main(
        [
            "web-sql",
            "--statement",
            statement,
            "--data",
            awkward_dir,
            "--output",
            output_dir,
        ],
        session,
    )
    expected = run_sql(plain_sql("weekly_sessions"), awkward_dir)
    assert_same_result(spark.read.parquet(output_dir), expected)


@pytest.mark.parametrize("job", ["session-facts", "rfm-scores"])
def test_output_tables_can_be_queried_by_name(run, spark, small_dir, tmp_path, job):
    name = job.replace("-", "_")
    run(job, data=small_dir, output=tmp_path / "table", table=f"nightly_{name}")
    output_df = spark.sql(f"SELECT * FROM nightly_{name}")
    assert_same_result(output_df, run_sql(plain_sql(name), small_dir))


def test_incremental_loads_by_period(run, spark, small_dir, tmp_path, capsys):
    cutoff = "2013-11-26 12:00"
    periods = {1: {"end": cutoff}, 2: {"start": cutoff, "end": "2100-01-01"}}
    for load_id, period in periods.items():
        run(
            "session-facts-load",
            data=small_dir,
            output=tmp_path / "facts",
            load=load_id,
            **period,
        )
        run(
            "page-reach-load",
            data=small_dir,
            output=tmp_path / "reach",
            load=load_id,
            **period,
        )
    merged_df = SessionFactsTable(spark, str(tmp_path / "facts")).read()
    assert_same_result(merged_df, run_sql(plain_sql("session_facts_upsert"), small_dir))

    run(
        "page-reach",
        summaries=tmp_path / "reach",
        first_day="2013-11-01",
        last_day="2013-12-31",
    )
    assert "/products" in capsys.readouterr().out


def test_streaming_job_ingests_published_messages(run, spark, small_dir, tmp_path):
    run("publish", data=small_dir, topic=tmp_path / "topic")
    run("ingest-messages", topic=tmp_path / "topic", output=tmp_path / "landing")
    count_df = (
        MessageIngestPipeline(spark, str(tmp_path / "landing"))
        .transactions()
        .groupBy()
        .count()
    )
    expected = run_sql(
        "SELECT count(transaction_id) FROM customer_transactions", small_dir
    )
    assert_rows(count_df, collect_rows(expected))
