"""A synthetic shop dataset with two customers and one product."""

from datetime import date

from smelthouse import schemas
from smelthouse.storage.warehouse import Warehouse

SHOP_TABLES = {
    schemas.CUSTOMERS: [
        (5, "K5", "Ada", "Lind", "S", None, date(2020, 1, 1)),
        (9, "K9", "Ida", "Holm", "M", "M", date(2020, 1, 1)),
    ],
    schemas.PRODUCTS: [(1, "AB-CD-P1", "Tent", 4, "M ", date(2020, 1, 1), None)],
    schemas.SALES: [
        ("O1", "P1", 5, 20240105, 20240107, 20240110, 20, 2, 10),
        ("O2", "P1", 9, 20240230, 0, 20240310, None, 1, 10),
        ("O3", "P2", 2, 20240301, 0, 20240310, 7, 1, 7),
    ],
    schemas.DEMOGRAPHICS: [("NASK5", date(1990, 2, 3), "F"), ("K9", None, "F")],
    schemas.LOCATIONS: [("K-5", "DE")],
    schemas.CATEGORIES: [("AB_CD", "Camp", "Tents", "Yes")],
}


def get_table_locations(warehouse: Warehouse) -> dict[tuple[str, str], list[str]]:
    """Return each table's data directories, which change on every write."""
    return {
        name: table.data_folders() for name, table in warehouse.stored_tables().items()
    }
