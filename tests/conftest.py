import pytest

from flightlens.session import build_session, overridden
from tests.odd_tables import write_edge_case_tables
from tests.support import LOW_LIMITS_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.log.level": "OFF",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a directory of small edge-case tables: nulls, ties, duplicates and unusual codes."""
    directory = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(directory)
    return str(directory)


@pytest.fixture(scope="session")
def ten_flights_dir(tmp_path_factory):
    """Return a directory with one synthetic flight file, small enough to verify results by hand."""
    directory = tmp_path_factory.mktemp("ten-flights")
    (directory / "flights.csv").write_text(
        '2008-03-08,,AA,,JFK,,ORD,,"0800",,0,,0,0\n'
        '2008-03-08,,UA,,JFK,,ORD,,"1159",,0,,30,30\n'
        '2008-03-10,,AA,,ORD,,LAX,,"1200",,0,,-5,0\n'
        '2008-03-10,,UA,,ORD,,LAX,,"1800",,20,,25,25\n'
        '2008-03-10,,AA,,ORD,,JFK,,"1500",,0,,10,10\n'
        '2008-03-09,,AA,,ORD,,LAX,,"1300",,0,,0,0\n'
        '2008-03-10,,DL,,ORD,,ATL,,"0900",,-3,,0,0\n'
        '2008-03-12,,DL,,ATL,,SFO,,"2400",,0,,0,0\n'
        '2008-03-12,,UA,,ORD,,LAX,,"0600",,0,,5,5\n'
        '2008-03-12,,UA,,SEA,,ORD,,"0700",,15,,12,12\n'
    )
    return str(directory)


@pytest.fixture
def as_if_huge(spark):
    """Lower the size thresholds so that small tables exercise the large-table code paths."""
    with overridden(spark, LOW_LIMITS_CONF):
        yield


@pytest.fixture(params=["small", "huge"])
def at_both_sizes(request):
    """Run a test once with the default size thresholds and once with :func:`as_if_huge`."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
