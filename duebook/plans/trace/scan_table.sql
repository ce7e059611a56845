FROM ar_documents
