"""Sources and sinks: table scans, workbooks, file manifests, JDBC and registered sources."""
