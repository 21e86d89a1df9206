"""Column functions: view-time parsing, column steps and message (JSON) handling."""
