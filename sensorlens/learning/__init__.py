"""Cross-validated training of boosted trees and MLlib classifiers."""
