"""Declared schemas of the landed source tables and of the typed tables built from them.

Every read names its schema so that a drifting payload fails loudly instead of
being silently re-inferred, and so that column pruning reaches the scan.
"""

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 6)

AWS_SPOT_HISTORY = T.StructType([
    T.StructField("pull_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("AvailabilityZone", T.StringType()),
    T.StructField("InstanceType", T.StringType()),
    T.StructField("ProductDescription", T.StringType()),
    T.StructField("SpotPrice", T.StringType()),
    T.StructField("Timestamp", T.StringType()),
])

AZURE_ITEM = T.StructType([
    T.StructField("armSkuName", T.StringType()),
    T.StructField("retailPrice", PRICE),
    T.StructField("unitOfMeasure", T.StringType()),
    T.StructField("armRegionName", T.StringType()),
    T.StructField("meterName", T.StringType()),
    T.StructField("productName", T.StringType()),
    T.StructField("type", T.StringType()),
])

AZURE_PRICE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("region", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("NextPageLink", T.StringType()),
    T.StructField("Items", T.ArrayType(AZURE_ITEM)),
])

RAW_SPOT_PRICES_LEGACY = T.StructType([
    T.StructField("az", T.StringType()),
    T.StructField("instance_type", T.StringType()),
    T.StructField("prod_desc", T.StringType()),
    T.StructField("spot_price", T.FloatType()),
    T.StructField("time_stamp", T.StringType()),
    T.StructField("provider", T.StringType()),
])

AWS_INSTANCE_TYPES = T.StructType([
    T.StructField("snapshot_at", T.TimestampType()),
    T.StructField("InstanceType", T.StringType()),
    T.StructField("FreeTierEligible", T.BooleanType()),
    T.StructField("ProcessorInfo", T.StructType([
        T.StructField("SupportedArchitectures", T.ArrayType(T.StringType())),
        T.StructField("SustainedClockSpeedInGhz", T.DoubleType()),
    ])),
    T.StructField("VCpuInfo", T.StructType([T.StructField("DefaultVCpus", T.IntegerType())])),
    T.StructField("MemoryInfo", T.StructType([T.StructField("SizeInMiB", T.LongType())])),
])

ON_DEMAND_LIST = T.StructType([
    T.StructField("list_date", T.DateType()),
    T.StructField("InstanceType", T.StringType()),
    T.StructField("OnDemandPrice", T.StringType()),
])

AZURE_VM_SIZES = T.StructType([
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("location", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("numberOfCores", T.IntegerType()),
    T.StructField("osDiskSizeInMB", T.LongType()),
    T.StructField("resourceDiskSizeInMB", T.LongType()),
    T.StructField("memoryInMB", T.LongType()),
    T.StructField("maxDataDiskCount", T.IntegerType()),
])

SOURCE_SCHEMAS = {
    "aws_spot_history": AWS_SPOT_HISTORY,
    "azure_price_pages": AZURE_PRICE_PAGES,
    "raw_spot_prices": RAW_SPOT_PRICES_LEGACY,
    "aws_instance_types": AWS_INSTANCE_TYPES,
    "on_demand_list": ON_DEMAND_LIST,
    "azure_vm_sizes": AZURE_VM_SIZES,
}

# Typed tables built by the ingest and load jobs.
SPOT_COLUMNS = ["az", "instance_type", "prod_desc", "spot_price", "time_stamp", "provider"]
FULL_KEY = ["provider", "az", "instance_type", "prod_desc", "time_stamp"]
SERIES = ["provider", "az", "instance_type", "prod_desc"]
SPEC_COLUMNS = ["instance_type", "free_tier", "architecture", "cpu_speed", "vpc", "memory", "provider"]
ON_DEMAND_COLUMNS = ["instance_type", "on_demand_price", "provider"]
AWS_CATALOG_COLUMNS = ["instance_type", "provider", "vpc", "cpu_speed", "memory", "spot_price",
                       "time_stamp", "az", "prod_desc", "architecture"]
AZURE_CATALOG_COLUMNS = ["instance_type", "provider", "vpc", "memory", "spot_price", "time_stamp",
                         "az", "prod_desc"]
CATALOG_COLUMNS = ["instance_type", "spot_price", "provider", "prod_desc", "vpc", "memory", "az",
                   "time_stamp"]
OBSERVATION_COLUMNS = ["provider", "az", "instance_type", "prod_desc", "time_stamp", "spot_price"]

SPOT_TABLE = T.StructType([
    T.StructField("az", T.StringType()),
    T.StructField("instance_type", T.StringType()),
    T.StructField("prod_desc", T.StringType()),
    T.StructField("spot_price", PRICE),
    T.StructField("time_stamp", T.TimestampNTZType()),
    T.StructField("provider", T.StringType()),
])

SPEC_TABLE = T.StructType([
    T.StructField("instance_type", T.StringType()),
    T.StructField("free_tier", T.BooleanType()),
    T.StructField("architecture", T.StringType()),
    T.StructField("cpu_speed", T.DoubleType()),
    T.StructField("vpc", T.IntegerType()),
    T.StructField("memory", T.LongType()),
    T.StructField("provider", T.StringType()),
])

ON_DEMAND_TABLE = T.StructType([
    T.StructField("instance_type", T.StringType()),
    T.StructField("on_demand_price", PRICE),
    T.StructField("provider", T.StringType()),
])
