SELECT unnest(['Class I', 'Class II', 'Class III']) AS classification
