WITH
{{ outputs }},
{{ class_metrics }}
SELECT experiment_id, model, class_index, support, n_predicted, n_correct, precision, recall, f1 FROM class_metrics
