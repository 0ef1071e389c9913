"""Document pipeline: arrival events, OCR responses, sheets and the records parsed from them."""
