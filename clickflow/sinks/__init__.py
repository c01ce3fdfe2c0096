"""Writers: tab-separated text, key-value containers, tables and keyed stores."""
