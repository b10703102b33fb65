"""Sources and sinks: data-model tables, code sets, result tables, bucketed layouts and external databases."""
