"""Small CSV deliveries for tests. All rows, including the malformed ones, are synthetic."""

from pathlib import Path

from pyspark.sql.types import StructType

from cityloom.sources.schemas import DELIVERY_SCHEMAS

RECORDS = {
    "resale": [
        "1,2024-01,NORTH,2 BED,1,MAIN ST,01 TO 04,10,Plain,1990,60 years,100,2024-02-01T00:00:00",
        "2,2024-01,NORTH,2 BED,1,MAIN ST,01 TO 04,20,Plain,1990,59 years,300,2024-02-01T00:00:00",
        "3,2024-04,NORTH,2 BED,,MAIN ST,01 TO 04,0,,1990,,50,2024-05-01T00:00:00",
        "4,2024-13,SOUTH,2 BED,1,SIDE ST,01 TO 04,10,Plain,1990,,100,2024-02-01T00:00:00",
        "5,2024-01,SOUTH,2 BED,1,SIDE ST,01 TO 04,10,Plain,1990,,NaN,2024-02-01T00:00:00",
        "6,2024-01,SOUTH,2 BED,1,SIDE ST,01 TO 04,10,Plain,unknown,,100,2024-02-01T00:00:00",
    ],
    "ridership": [
        "1,,A1,Red,red,0,0,2000,0,2024,1,5,4,0.5",
        "2,Alpha,A1,Red,red,0,0,2000,0,2024,0,0,0,0.25",
        "3,Renamed,A1,Blue,blue,0,0,2000,0,2025,2,2,2,NaN",
        "4,,B1,Red,red,0,0,2000,0,2024,1,8,1,0.5",
    ],
    "population": [
        "North,2024,0-17,F,10,Infinity",
        "North,2024,0-17,F,10,nan",
        "North,,0-17,M,10,1.5",
    ],
    "schools": [
        "1,Hill,Lower,East,,1 Lane,012345,0,0,,S1,10,1,10",
        "2,Hill,Upper,West,,2 Lane,9,0,0,2024,S1,30,2,15",
    ],
    "energy": ['2024,13,"",Grid,-1.005,2,', "2024,,Homes,Grid,1,2,3"],
    "feedback": ["1,Charts,,,2024-01-01T00:00:00", '2,"",4,fine,2024-01-01T00:00:00'],
}


def write_delivery_csv(
    output_dir: Path, dataset: str, records: list[str] | None = None
) -> str:
    path = output_dir / f"{dataset}.csv"
    header = ",".join(StructType.fromDDL(DELIVERY_SCHEMAS[dataset]).names)
    path.write_bytes(
        "\r\n".join(
            [header, *(RECORDS[dataset] if records is None else records)]
        ).encode()
    )
    return str(path)


def write_delivery_csvs(output_dir: Path) -> dict[str, str]:
    return {
        dataset: write_delivery_csv(output_dir, dataset) for dataset in DELIVERY_SCHEMAS
    }
