"""Reports on telemetry records and history, implemented as DataFrame transformations.

Unless documented otherwise, records without a device id are assigned to the default device, statistics use only
finite values, and *readings* are records deduplicated by device and timestamp, keeping the latest arrival.
"""
