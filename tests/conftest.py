import pytest

from cityloom.runtime import build_session
from cityloom.sources.schemas import INPUT_TABLE_SCHEMAS
from cityloom.sources.warehouse import Warehouse
from tests.hostile import write_adversarial_copy
from tests.support import get_sample_dir, add_auxiliary_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a half-hour offset with daylight saving to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(spark, tmp_path_factory) -> str:
    return add_auxiliary_tables(
        write_adversarial_copy(
            get_sample_dir("sf0.001"), tmp_path_factory.mktemp("hostile")
        ),
        200,
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return add_auxiliary_tables(
        write_tables(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_TABLE_SCHEMAS, [])
        ),
        0,
    )


@pytest.fixture(params=["sample", "hostile"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles span multiple partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def settings(spark):
    original_conf = {}

    def set_sql_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(
                f"spark.sql.{key}", spark.conf.get(f"spark.sql.{key}", None)
            )
            spark.conf.set(f"spark.sql.{key}", value)

    yield set_sql_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
