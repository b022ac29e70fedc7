"""Column expressions for strict JSON parsing, UTC time, tokenization, profile trees and statistics."""
