"""Reading raw tables and files, typed loads, and writing results."""
