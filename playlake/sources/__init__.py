"""Landing-zone readers: decoded text files, whole-file JSON, CSV and ZIP archives."""
