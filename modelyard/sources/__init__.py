"""I/O for catalog tables, labelled datasets, CSV files, directory trees and job output."""
