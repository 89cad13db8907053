"""Extract crime statistics from downloaded documents: bulletin tables, bulletin OCR text and spreadsheets."""
