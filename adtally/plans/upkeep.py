"""Warehouse maintenance: compact small files and find unreferenced data folders."""

from adtally.sources.warehouse import Snapshot, Warehouse


def gather_small_batches(
    warehouse: Warehouse, small_bytes: int = 128 << 20
) -> Snapshot:
    """Compact each table's small appended folders into one, so that readers list and open fewer files."""
    transaction = warehouse.begin()
    base_snapshot = transaction.base
    small_folders = {
        table: [
            folder
            for folder in base_snapshot.undated_folders(table)
            if warehouse.files.size(warehouse.path(folder)) < small_bytes
        ]
        for table in base_snapshot.tables
    }
    folders_to_compact = {
        table: folders for table, folders in small_folders.items() if len(folders) > 1
    }
    for table, folders in folders_to_compact.items():
        transaction.gather(table, folders)
    return transaction.commit() if folders_to_compact else base_snapshot


def expired_folders(warehouse: Warehouse, keep_versions: int = 10) -> list[str]:
    """List the data folders that the latest ``keep_versions`` commits do not reference.

    These come from replaced tables and failed runs. The library never deletes data, so pass this list to
    your own retention job. Folders written by a run that may still be in progress are excluded.
    """
    if keep_versions < 1:
        raise ValueError("The newest version must be kept")
    latest_version = warehouse.snapshot().version
    retained_snapshots = [
        warehouse.snapshot(version)
        for version in range(
            max(latest_version - keep_versions, 0) + 1, latest_version + 1
        )
    ]
    referenced_folders = {
        folder
        for snapshot in retained_snapshots
        for table in snapshot.tables
        for folder in snapshot.folders(table)
    }
    referenced_parents = {folder.rpartition("/")[0] for folder in referenced_folders}

    candidates = []
    for write_folder in warehouse.writes_until(latest_version):
        if write_folder in referenced_parents:
            children = warehouse.files.names_in(warehouse.path(write_folder))
            candidates += [
                f"{write_folder}/{child}"
                for child in children
                if "=" in child or child.endswith(".parquet")
            ]
        else:
            candidates.append(write_folder)
    return [
        warehouse.path(folder)
        for folder in candidates
        if folder not in referenced_folders
    ]
