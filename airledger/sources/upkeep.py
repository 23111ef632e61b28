"""Table maintenance for an output folder with active writers."""

from pyspark.sql import SparkSession

from airledger.session import configure
from airledger.sources import layouts
from airledger.sources.tables import FolderTable, Layout


def compact_tables(spark: SparkSession, output_dir: str) -> list[str]:
    """Compact every table and feed in the folder, and list the subfolders that are now obsolete.

    Safe to run while streams are writing. No files are deleted.
    """
    configure(spark)
    obsolete = []
    for layout in vars(layouts).values():
        if isinstance(layout, Layout):
            table = FolderTable(spark, f"{output_dir}/{layout.name}", layout)
            table.compact()
            obsolete += table.obsolete_folders()
    return obsolete
